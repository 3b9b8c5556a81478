-- uses: typed_cells
SELECT workbook_id, row_num, entry_date AS withdrawal_date, cells[2] AS business,
       cells[3] AS concept, amount AS amount_clp, cells[5] AS reason,
       cells[6] AS payment_method, cells[7] AS notes
FROM typed_cells
WHERE table_name = 'retiros' AND is_entry
