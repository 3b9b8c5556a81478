-- uses: good_exports
SELECT DISTINCT ON (workbook_id, sheet_name)
       workbook_id, sheet_name, export_id, exported_at, len(grid) AS row_count,
       len(flatten(grid)) AS cell_count
FROM good_exports
ORDER BY exported_at DESC, export_id DESC
