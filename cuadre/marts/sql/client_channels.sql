-- The channel that first brought each client.
-- uses: all_sales
SELECT workbook_id, client_key,
       coalesce(first(channel ORDER BY transaction_date NULLS LAST, channel)
                    FILTER (channel IS NOT NULL), 'unknown') AS channel
FROM all_sales
WHERE client_key IS NOT NULL
GROUP BY workbook_id, client_key
