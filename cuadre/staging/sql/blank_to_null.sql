-- uses: raw_cells
SELECT table_name, workbook_id, row_num,
       nullif(date_text, '') AS date_text, nullif(amount_text, '') AS amount_text
FROM raw_cells
