-- The raw rows as they stood after each run. The whole run takes the place of the workbook.
-- uses: fetched_rows raw_parquet_scan
WITH versions AS (
    SELECT workbook_id, run_date AS after_run, table_name,
           max(run_date) FILTER (status = 'ok')
               OVER (PARTITION BY workbook_id, table_name ORDER BY run_date) AS run_date
    FROM judged_fetches
)
SELECT table_name, {'id': workbook_id, 'run_date': after_run} AS workbook_id, row_num, cells
FROM versions JOIN fetched_rows USING (workbook_id, table_name, run_date)
UNION ALL
SELECT table_name, {'id': workbook_id, 'run_date': after_run}, row_num, cells
FROM versions JOIN raw_parquet_scan USING (workbook_id, table_name)
WHERE run_date IS NULL
