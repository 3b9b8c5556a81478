-- uses: stg_tatuajes stg_retiros int_sales_unioned int_cashflow_unioned dim_clients
SELECT * EXCLUDE (severity), if(failures = 0, 'pass', severity) AS status
FROM (
    SELECT workbook_id, 'stg_tatuajes' AS model, 'client_name' AS column_name,
           'not_null' AS check_name, 'error' AS severity, count(*) AS rows_checked,
           count(*) - count(client_name) AS failures
    FROM stg_tatuajes GROUP BY workbook_id
    UNION ALL
    SELECT workbook_id, 'int_sales_unioned', 'client_name', 'not_null', 'error', count(*),
           count(*) - count(client_name)
    FROM int_sales_unioned GROUP BY workbook_id
    UNION ALL
    SELECT workbook_id, 'int_sales_unioned', 'business_line', 'accepted_values', 'error', count(*),
           count(DISTINCT business_line) FILTER (business_line NOT IN ('tattoo', 'art', 'makeup'))
    FROM int_sales_unioned GROUP BY workbook_id
    UNION ALL
    SELECT workbook_id, 'int_cashflow_unioned', 'cashflow_type', 'accepted_values', 'error',
           count(*),
           count(DISTINCT cashflow_type) FILTER (cashflow_type NOT IN ('expense', 'withdrawal'))
    FROM int_cashflow_unioned GROUP BY workbook_id
    UNION ALL
    SELECT workbook_id, 'stg_tatuajes', 'tattoo_date', 'not_null', 'warn', count(*),
           count(*) - count(tattoo_date)
    FROM stg_tatuajes GROUP BY workbook_id
    UNION ALL
    SELECT workbook_id, 'stg_tatuajes', 'price_clp', 'not_null', 'warn', count(*),
           count(*) - count(price_clp)
    FROM stg_tatuajes GROUP BY workbook_id
    UNION ALL
    SELECT workbook_id, 'stg_retiros', 'payment_method', 'accepted_values', 'warn', count(*),
           count(DISTINCT payment_method)
               FILTER (payment_method NOT IN ('Efectivo', 'Transferencia', 'Débito', 'Crédito'))
    FROM stg_retiros GROUP BY workbook_id
    UNION ALL
    SELECT workbook_id, 'dim_clients', 'email', 'unique', 'warn', count(*),
           count(DISTINCT email) FILTER (users > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY workbook_id, email) AS users FROM dim_clients)
    GROUP BY workbook_id
    UNION ALL
    SELECT workbook_id, 'campaigns', 'channel', 'relationships', 'warn', count(*),
           count(channel) - count(is_known)
    FROM campaigns
    LEFT JOIN (SELECT DISTINCT workbook_id, acquisition_channel AS channel, true AS is_known
               FROM stg_tatuajes) USING (workbook_id, channel)
    GROUP BY workbook_id)
