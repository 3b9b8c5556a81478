-- uses: fetched_rows
SELECT table_name, workbook_id, row_num, cells
FROM fetched_rows
WHERE next_run_date IS NULL
