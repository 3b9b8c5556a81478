SELECT DISTINCT workbook_id, run_date, sheet_name, row_num, cells
FROM sheet_rows
WHERE len(list_filter(cells, lambda cell: regexp_matches(cell, '[^\t-\r\x1c-\x1f\x85\pZ]'))) > 0
