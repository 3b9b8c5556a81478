-- uses: grid_rows
SELECT workbook_id, run_date, sheet_name, count(*) AS landed_rows,
       sum(len(cells))::BIGINT AS cell_count, max(row_num) AS last_row_num,
       max(fetched_at) AS fetched_at
FROM grid_rows
GROUP BY ALL
