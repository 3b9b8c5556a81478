-- uses: past_sales
SELECT *, lag(visit_date) OVER in_time AS previous_date, lead(visit_date) OVER in_time AS next_date
FROM (SELECT DISTINCT workbook_id, client_key, transaction_date AS visit_date
      FROM past_sales
      WHERE client_key IS NOT NULL)
WINDOW in_time AS (PARTITION BY workbook_id, client_key ORDER BY visit_date)
