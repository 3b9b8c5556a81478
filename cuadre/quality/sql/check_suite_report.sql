-- uses: int_sales_unioned int_cashflow_unioned
SELECT *, failures = 0 AS passed
FROM (SELECT 'stg_tatuajes' AS model, 'client_name' AS column_name, 'not_null' AS check_name,
             count(*) AS rows_checked, count(*) - count(client_name) AS failures
      FROM stg_tatuajes
      UNION ALL
      SELECT 'int_sales_unioned', 'client_name', 'not_null', count(*), count(*) - count(client_name)
      FROM int_sales_unioned
      UNION ALL
      SELECT 'int_sales_unioned', 'business_line', 'accepted_values', count(*),
             count(DISTINCT business_line) FILTER (business_line NOT IN ('tattoo', 'art', 'makeup'))
      FROM int_sales_unioned
      UNION ALL
      SELECT 'int_cashflow_unioned', 'cashflow_type', 'accepted_values', count(*),
             count(DISTINCT cashflow_type) FILTER (cashflow_type NOT IN ('expense', 'withdrawal'))
      FROM int_cashflow_unioned)
