-- How often each good fetch holds each content.
-- uses: fetched_rows
SELECT workbook_id, table_name, fetch_number, run_date, next_run_date, cells, count(*) AS copies
FROM fetched_rows
GROUP BY ALL
