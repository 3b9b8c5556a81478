-- uses: fetched_rows
SELECT run_date, workbook_id, sheet_name, count(*) AS data_rows, max(row_num) AS last_row_num
FROM fetched_rows
WHERE run_date > (SELECT max(run_date) FROM sheet_rows) - 3
GROUP BY ALL
