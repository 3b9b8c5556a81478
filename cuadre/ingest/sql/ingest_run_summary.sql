-- uses: judged_fetches
SELECT workbook_id, run_date,
       coalesce(list(sheet_name ORDER BY sheet_order) FILTER (status = 'ok'), []) AS successful,
       coalesce(list(sheet_name ORDER BY sheet_order) FILTER (status <> 'ok'), []) AS failed,
       count(*) AS total,
       coalesce(sum(data_rows) FILTER (status = 'ok'), 0)::BIGINT AS rows_extracted
FROM judged_fetches
GROUP BY workbook_id, run_date
