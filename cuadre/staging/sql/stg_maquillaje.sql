-- uses: typed_cells
SELECT workbook_id, row_num, cells[1] AS client_name, entry_date AS booking_date,
       amount AS price_clp, cells[4] AS location, cells[5] AS style, cells[6] AS notes
FROM typed_cells
WHERE table_name = 'maquillaje' AND is_entry
