-- uses: churn_risk
SELECT workbook_id,
       (row_number() OVER (PARTITION BY workbook_id
                           ORDER BY round(lifetime_value, 2) DESC, client_key))::INT AS call_order,
       client_key, lifetime_value, days_inactive, phone, business_line AS last_line,
       description AS last_description
FROM churn_risk
JOIN (SELECT DISTINCT ON (workbook_id, client_key) *
      FROM all_sales
      ORDER BY transaction_date DESC NULLS LAST, business_line DESC, row_num DESC)
    USING (workbook_id, client_key)
QUALIFY call_order <= 20
