-- uses: all_sales
SELECT workbook_id, client_key, count(*) OVER client AS visits, transaction_date AS loyal_since,
       business_line AS loyal_line
FROM all_sales
WHERE client_key IS NOT NULL
WINDOW client AS (PARTITION BY workbook_id, client_key)
QUALIFY row_number() OVER (client ORDER BY transaction_date NULLS LAST, business_line, row_num) = 5
