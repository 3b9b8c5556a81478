-- uses: typed_cells
SELECT table_name, workbook_id, row_num, amount_text AS raw_text, amount AS amount_clp,
       amount_status AS status
FROM typed_cells
