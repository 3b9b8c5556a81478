-- uses: typed_cells
SELECT table_name, workbook_id, min(row_num) AS first_row_num,
       list(row_num ORDER BY row_num) AS row_nums, count(*) AS copies,
       (count(*) - 1) * amount AS excess_clp
FROM typed_cells
WHERE is_entry
GROUP BY table_name, workbook_id, cells, amount
HAVING count(*) > 1
