-- uses: judged_fetches
SELECT *, lag(run_date) OVER in_time AS previous_run_date,
       lead(run_date) OVER in_time AS next_run_date, row_number() OVER in_time AS fetch_number
FROM judged_fetches
WHERE status = 'ok'
WINDOW in_time AS (PARTITION BY workbook_id, sheet_name ORDER BY run_date)
