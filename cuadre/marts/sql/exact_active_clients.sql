-- What the client sketches estimate.
-- uses: all_sales
WITH visits AS (
    SELECT unnest([business_line, 'all']) AS line, month_start, (workbook_id, client_key) AS client
    FROM all_sales
    WHERE client_key IS NOT NULL AND month_start IS NOT NULL
)
SELECT line AS business_line, months.month_start,
       count(*) FILTER (visits.month_start = months.month_start) AS sale_rows,
       count(DISTINCT client) FILTER (visits.month_start = months.month_start) AS month_clients,
       count(DISTINCT client) AS trailing_clients
FROM (SELECT DISTINCT line, month_start FROM visits) AS months
JOIN visits USING (line)
WHERE date_diff('month', visits.month_start, months.month_start) BETWEEN 0 AND 11
GROUP BY line, months.month_start
