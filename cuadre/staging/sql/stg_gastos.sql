-- uses: typed_cells
SELECT workbook_id, row_num, entry_date AS expense_date, cells[2] AS business,
       cells[3] AS description, cells[4] AS category, amount AS amount_clp,
       cells[6] AS payment_method, cells[7] AS notes
FROM typed_cells
WHERE table_name = 'gastos' AND is_entry
