-- uses: dim_clients dim_clients_of_raw_refresh_merge
SELECT workbook_id, client_key,
       CASE WHEN older.visits IS NULL THEN 'inserted'
            WHEN newer.visits IS NULL THEN 'deleted'
            ELSE 'updated'
       END AS action,
       newer.* EXCLUDE (workbook_id, client_key)
FROM dim_clients AS older
FULL JOIN dim_clients_of_raw_refresh_merge AS newer USING (workbook_id, client_key)
WHERE abs(newer.lifetime_value - older.lifetime_value) > 0.005
   OR (newer.visits, newer.first_date, newer.last_date, newer.line_count,
       newer.phone, newer.email, newer.instagram)
      IS DISTINCT FROM
      (older.visits, older.first_date, older.last_date, older.line_count,
       older.phone, older.email, older.instagram)
