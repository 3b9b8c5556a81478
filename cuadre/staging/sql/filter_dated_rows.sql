-- uses: raw_cells
SELECT table_name, workbook_id, row_num, cells
FROM raw_cells
WHERE is_entry AND table_name IN ('gastos', 'retiros')
