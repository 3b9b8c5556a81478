-- The data rows of good fetches, under their own headers and in their raw table's order.
-- uses: good_fetches
SELECT fetches.*, grid.row_num,
       [coalesce(grid.cells[i], '') FOR i IN range(1, len(header) + 1) IF header[i] <> '']
           AS cell_values,
       [CASE WHEN wanted IN header THEN coalesce(grid.cells[list_position(header, wanted)], '') END
        FOR wanted IN required] AS cells
FROM good_fetches AS fetches
JOIN grid_rows AS grid USING (workbook_id, run_date, sheet_name)
WHERE grid.row_num > header_row AND is_filled
