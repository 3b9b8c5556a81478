-- uses: good_exports
SELECT export_id, generate_subscripts(grid, 1) AS row_num, workbook_id, sheet_name,
       unnest(grid) AS cells
FROM good_exports
