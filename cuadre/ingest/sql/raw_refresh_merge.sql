-- uses: fetched_rows raw_cells
SELECT table_name, workbook_id, row_num, cells, run_date AS source_run_date
FROM fetched_rows
WHERE next_run_date IS NULL
UNION ALL
SELECT table_name, workbook_id, row_num, cells, NULL
FROM raw_cells ANTI JOIN good_fetches USING (workbook_id, table_name)
