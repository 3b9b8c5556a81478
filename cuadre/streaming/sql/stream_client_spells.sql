-- uses: all_sales
WITH gaps AS (
    SELECT *, transaction_date - lag(transaction_date) OVER (PARTITION BY workbook_id, client_key
                                                             ORDER BY transaction_date) AS gap
    FROM all_sales
    WHERE client_key IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT workbook_id, client_key, min(transaction_date) AS spell_start,
       max(transaction_date) AS spell_end, count(*) AS visits,
       coalesce(sum(price_clp), 0) AS revenue
FROM (SELECT *, count(*) FILTER (gap > 180) OVER (PARTITION BY workbook_id, client_key
                                                  ORDER BY transaction_date) AS spell
      FROM gaps)
GROUP BY workbook_id, client_key, spell
