SELECT table_name, workbook_id, column_name, count(*) AS row_count,
       count(*) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count,
       count(DISTINCT nullif(cell, '')) AS distinct_count, max(length(cell))::INT AS max_length
FROM (SELECT 'tatuajes' AS table_name, * FROM tatuajes
      UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (workbook_id, row_num))))
      UNION ALL
      SELECT 'arte', * FROM arte
      UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (workbook_id, row_num))))
      UNION ALL
      SELECT 'maquillaje', * FROM maquillaje
      UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (workbook_id, row_num))))
      UNION ALL
      SELECT 'gastos', * FROM gastos
      UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (workbook_id, row_num))))
      UNION ALL
      SELECT 'retiros', * FROM retiros
      UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (workbook_id, row_num)))))
GROUP BY ALL
