-- Every raw row, with the cells that staging looks at. The first is the name or an outflow's date.
-- uses: raw_parquet_scan
SELECT table_name, workbook_id, row_num, cells, coalesce(cells[1], '') <> '' AS is_entry,
       CASE WHEN table_name = 'tatuajes' THEN cells[9]
            WHEN table_name IN ('arte', 'maquillaje') THEN cells[2]
            ELSE cells[1]
       END AS date_text,
       CASE table_name WHEN 'tatuajes' THEN cells[10]
                       WHEN 'maquillaje' THEN cells[3]
                       WHEN 'gastos' THEN cells[5]
                       ELSE cells[4]
       END AS amount_text
FROM raw_parquet_scan
