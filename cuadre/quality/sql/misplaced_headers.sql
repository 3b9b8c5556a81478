-- uses: configured_sheets
SELECT workbook_id, run_date, sheet_name, header_row AS configured_row, row_num AS found_row,
       len([wanted FOR wanted IN required IF list_contains(cells, wanted)])::INT AS headers_found
FROM sheet_rows JOIN configured_sheets USING (sheet_name)
WHERE 2 * headers_found > len(required)
QUALIFY row_num <> header_row
    AND row_number() OVER (PARTITION BY workbook_id, run_date, sheet_name
                           ORDER BY headers_found DESC, row_num <> header_row, row_num) = 1
