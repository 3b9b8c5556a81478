-- uses: conform_and_tag_of_exported_rows
SELECT export_id, row_num, workbook_id, entry_type, client_name, transaction_date, description,
       amount_clp
FROM conform_and_tag_of_exported_rows
JOIN (SELECT DISTINCT export_id, workbook_id,
             CASE table_name WHEN 'tatuajes' THEN 'tattoo'
                             WHEN 'arte' THEN 'art'
                             WHEN 'maquillaje' THEN 'makeup'
                             WHEN 'gastos' THEN 'expense'
                             ELSE 'withdrawal'
             END AS entry_type
      FROM exported_rows) USING (workbook_id, entry_type)
