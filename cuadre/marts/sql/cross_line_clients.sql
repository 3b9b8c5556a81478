-- uses: all_sales
WITH starts AS (
    SELECT workbook_id, client_key, business_line, min(transaction_date) AS started
    FROM all_sales
    WHERE client_key IS NOT NULL
    GROUP BY ALL
)
SELECT workbook_id, origin.business_line AS from_line, to_line, count(*) AS from_clients,
       count(other.business_line) AS shared_clients,
       count(*) FILTER (other.started > origin.started) AS moved_clients,
       avg(other.started - origin.started) FILTER (other.started > origin.started)
           AS mean_days_to_move
FROM (SELECT *, unnest(['tattoo', 'art', 'makeup']) AS to_line FROM starts) AS origin
LEFT JOIN (SELECT *, business_line AS to_line FROM starts) AS other
    USING (workbook_id, client_key, to_line)
WHERE to_line <> origin.business_line
GROUP BY ALL
