-- uses: int_sales_unioned int_cashflow_unioned
SELECT *, count(*) AS n_records
FROM (SELECT workbook_id, 'int_sales_unioned' AS model,
             unnest(['business_line', 'payment_method']) AS column_name,
             unnest([business_line, payment_method]) AS value_field
      FROM int_sales_unioned
      UNION ALL
      SELECT workbook_id, 'int_cashflow_unioned', unnest(['cashflow_type', 'payment_method']),
             unnest([cashflow_type, payment_method])
      FROM int_cashflow_unioned)
WHERE NOT list_contains(CASE column_name WHEN 'business_line' THEN ['tattoo', 'art', 'makeup']
                                         WHEN 'cashflow_type' THEN ['expense', 'withdrawal']
                                         ELSE ['Efectivo', 'Transferencia', 'Débito', 'Crédito']
                        END, value_field)
GROUP BY ALL
