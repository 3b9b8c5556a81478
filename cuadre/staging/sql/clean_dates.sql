-- uses: typed_cells
SELECT table_name, workbook_id, row_num, date_text AS raw_text, entry_date AS parsed_date,
       date_status AS status
FROM typed_cells
