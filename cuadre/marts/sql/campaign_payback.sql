-- uses: credited_sessions dim_clients
WITH won AS (
    SELECT campaign_id, workbook_id, client_key
    FROM (SELECT DISTINCT ON (workbook_id, client_key) workbook_id, row_num
          FROM all_sales
          WHERE business_line = 'tattoo' AND transaction_date IS NOT NULL
          ORDER BY transaction_date, row_num)
    JOIN credited_sessions USING (workbook_id, row_num)
    JOIN dim_clients USING (workbook_id, client_key)
    WHERE transaction_date = first_date
), earnings AS (
    SELECT campaign_id, client_key, transaction_date, price_clp,
           sum(price_clp) OVER (PARTITION BY campaign_id ORDER BY transaction_date) AS earned
    FROM won JOIN all_sales USING (workbook_id, client_key)
    WHERE transaction_date IS NOT NULL
)
SELECT campaign_id, workbook_id, count(DISTINCT client_key) AS new_clients,
       spend / nullif(new_clients, 0) AS cost_per_client,
       coalesce(sum(price_clp), 0) AS lifetime_revenue,
       min(transaction_date) FILTER (earned >= spend) AS payback_date
FROM (SELECT *, CASE WHEN isfinite(spend_clp) AND spend_clp > 0 THEN spend_clp END AS spend
      FROM campaigns)
LEFT JOIN earnings USING (campaign_id)
GROUP BY campaign_id, workbook_id, spend
