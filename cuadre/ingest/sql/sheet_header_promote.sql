-- uses: fetched_rows
SELECT workbook_id, run_date, sheet_name, row_num, headers, cell_values
FROM fetched_rows
