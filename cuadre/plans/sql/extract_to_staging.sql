-- uses: conform_and_tag_of_raw_parquet_sink fetched_rows
SELECT workbook_id, entry_type, row_num, run_date, client_name, transaction_date, amount_clp,
       [name FOR name IN headers IF name NOT IN required] AS extra_headers,
       list_where(cell_values, [name NOT IN required FOR name IN headers]) AS extra_values
FROM conform_and_tag_of_raw_parquet_sink
JOIN (SELECT *, CASE table_name WHEN 'tatuajes' THEN 'tattoo' WHEN 'arte' THEN 'art'
                                WHEN 'maquillaje' THEN 'makeup' WHEN 'gastos' THEN 'expense'
                                ELSE 'withdrawal'
                END AS entry_type
      FROM fetched_rows
      WHERE next_run_date IS NULL AND list_has_all(headers, required))
    USING (workbook_id, entry_type, row_num)
