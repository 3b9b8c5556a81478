SELECT *, count(*) OVER (PARTITION BY workbook_id, table_name) > 1 AS collides
FROM (SELECT workbook_id, sheet_name,
             replace(trim(regexp_replace(
                 lower(regexp_replace(sheet_name, '[^\pL\pN\t-\r\x1c-\x1f\x85\pZ]', '', 'g')),
                 '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g')), ' ', '_') AS table_name,
             count(DISTINCT (run_date, row_num)) AS grid_rows
      FROM sheet_rows
      GROUP BY workbook_id, sheet_name)
