-- uses: int_sales_unioned int_cashflow_unioned
SELECT *
FROM (SELECT 'int_sales_unioned' AS model,
             unnest([CASE WHEN client_name IS NULL THEN 'client_name' END,
                     CASE WHEN transaction_date IS NULL THEN 'transaction_date' END,
                     CASE WHEN price_clp IS NULL THEN 'price_clp' END]) AS column_name,
             workbook_id, business_line AS entry_type, row_num
      FROM int_sales_unioned
      UNION ALL
      SELECT 'int_cashflow_unioned',
             unnest([CASE WHEN transaction_date IS NULL THEN 'transaction_date' END,
                     CASE WHEN amount_clp IS NULL THEN 'amount_clp' END]),
             workbook_id, cashflow_type, row_num
      FROM int_cashflow_unioned)
WHERE column_name IS NOT NULL
