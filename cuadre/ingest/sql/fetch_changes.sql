-- uses: content_copies
SELECT workbook_id, table_name, good_fetches.run_date, cells, previous_run_date,
       coalesce(newer.copies, 0) - coalesce(older.copies, 0) AS delta
FROM content_copies AS newer
FULL JOIN (SELECT * REPLACE (fetch_number + 1 AS fetch_number) FROM content_copies) AS older
    USING (workbook_id, table_name, fetch_number, cells)
JOIN good_fetches USING (workbook_id, table_name, fetch_number)
WHERE previous_run_date IS NOT NULL AND delta <> 0
