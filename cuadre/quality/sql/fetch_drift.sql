-- uses: good_fetches
SELECT newer.workbook_id, newer.sheet_name, newer.run_date, newer.previous_run_date,
       [h FOR h IN newer.headers IF h NOT IN older.headers] AS added_headers,
       [h FOR h IN older.headers IF h NOT IN newer.headers] AS removed_headers,
       [h FOR h IN newer.headers IF h IN older.headers]
           <> [h FOR h IN older.headers IF h IN newer.headers] AS reordered,
       newer.data_rows, older.data_rows AS previous_rows,
       10 * newer.data_rows < 9 * older.data_rows AS shrunk
FROM good_fetches AS newer
JOIN good_fetches AS older
    ON older.workbook_id = newer.workbook_id AND older.sheet_name = newer.sheet_name
   AND older.run_date = newer.previous_run_date
