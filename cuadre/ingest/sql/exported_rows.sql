-- The data rows of each sheet's latest export with a good header, in their raw table's order.
-- uses: sheet_grid_scan configured_sheets
SELECT export_id, table_name, current.workbook_id, row_num,
       [CASE WHEN wanted IN header THEN coalesce(scan.cells[list_position(header, wanted)], '') END
        FOR wanted IN required] AS cells
FROM (SELECT *, grid[header_row] AS header, [cell FOR cell IN header IF cell <> ''] AS headers
      FROM good_exports JOIN configured_sheets USING (sheet_name)
      WHERE len(headers) > 0 AND list_unique(headers) = len(headers)
      QUALIFY row_number() OVER (PARTITION BY workbook_id, sheet_name
                                 ORDER BY exported_at DESC, export_id DESC) = 1) AS current
JOIN sheet_grid_scan AS scan USING (export_id)
WHERE row_num > header_row
  AND regexp_matches(array_to_string(scan.cells, ''), '[^\t-\r\x1c-\x1f\x85\pZ]')
