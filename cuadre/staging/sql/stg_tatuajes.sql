-- uses: typed_cells
SELECT workbook_id, row_num, cells[1] AS client_name, cells[2] AS client_rut,
       cells[3] AS client_comuna, cells[4] AS client_phone, cells[5] AS client_instagram,
       cells[6] AS client_email, cells[7] AS tattoo_description, cells[8] AS body_zone,
       entry_date AS tattoo_date, amount AS price_clp, cells[11] AS payment_method,
       cells[12] AS location_type, cells[13] AS style, cells[14] AS client_type,
       cells[15] AS acquisition_channel, cells[16] AS notes
FROM typed_cells
WHERE table_name = 'tatuajes' AND is_entry
