-- uses: grid_rows
SELECT workbook_id, run_date, sheet_name, max(row_num) AS row_count,
       max(len(cells))::INT AS col_count, count(*) FILTER (is_filled) AS filled_rows
FROM grid_rows
GROUP BY ALL
