-- uses: typed_cells
SELECT workbook_id, row_num, cells[1] AS client_name, entry_date AS sale_date,
       cells[3] AS artwork_description, amount AS price_clp, cells[5] AS style, cells[6] AS notes
FROM typed_cells
WHERE table_name = 'arte' AND is_entry
