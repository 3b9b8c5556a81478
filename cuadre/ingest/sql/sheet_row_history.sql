-- uses: content_copies
SELECT workbook_id, table_name, cells, min(run_date) AS valid_from,
       last(next_run_date ORDER BY run_date) AS valid_to, copies
FROM (SELECT *, fetch_number - row_number() OVER (
                    PARTITION BY workbook_id, table_name, cells, copies ORDER BY run_date) AS stretch
      FROM content_copies)
GROUP BY workbook_id, table_name, cells, copies, stretch
