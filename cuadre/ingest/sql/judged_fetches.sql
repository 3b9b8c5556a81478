-- Each run and configured sheet with its header, status and number of data rows.
-- uses: grid_rows configured_sheets
SELECT *, list_filter(header, lambda cell: cell <> '') AS headers,
       CASE WHEN all_rows = 0 THEN 'missing'
            WHEN coalesce(len(headers), 0) = 0 THEN 'no_header'
            WHEN list_unique(headers) < len(headers) THEN 'duplicate_header'
            ELSE 'ok'
       END AS status
FROM (SELECT workbook_id, run_date, configured_sheets.*, count(row_num) AS all_rows,
             any_value(cells) FILTER (row_num = header_row) AS header,
             count(*) FILTER (row_num > header_row AND is_filled) AS data_rows
      FROM (SELECT DISTINCT workbook_id, run_date,
                   unnest((SELECT list(sheet_name) FROM configured_sheets)) AS sheet_name
            FROM sheet_rows)
      JOIN configured_sheets USING (sheet_name)
      LEFT JOIN grid_rows USING (workbook_id, run_date, sheet_name)
      GROUP BY ALL)
