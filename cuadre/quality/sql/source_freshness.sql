-- uses: judged_fetches raw_parquet_scan
WITH workbooks AS (
    SELECT workbook_id FROM sheet_rows UNION SELECT workbook_id FROM raw_parquet_scan
), sheets AS (
    SELECT workbook_id, sheet_name, max(run_date) FILTER (status = 'ok') AS last_ok_date,
           coalesce(list(run_date) FILTER (run_date IS NOT NULL), []) AS run_dates
    FROM (SELECT *, unnest((SELECT list(sheet_name) FROM configured_sheets)) AS sheet_name
          FROM workbooks)
    LEFT JOIN judged_fetches USING (workbook_id, sheet_name)
    GROUP BY workbook_id, sheet_name
)
SELECT workbook_id, sheet_name, last_ok_date, (as_of - last_ok_date)::INT AS age_days,
       len([ran FOR ran IN run_dates IF last_ok_date IS NULL OR ran > last_ok_date]) AS failed_runs,
       last_ok_date IS NULL OR age_days >= 3 AS stale
FROM (SELECT *, (SELECT max(run_date) FROM sheet_rows) AS as_of FROM sheets)
