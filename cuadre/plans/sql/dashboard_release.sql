-- uses: workbook_headlines_of_raw_refresh_merge withheld_workbooks ingest_run_summary
SELECT everyone.workbook_id, sound.workbook_id IS NULL AS withheld, failed_sheets,
       (SELECT max(run_date) FROM sheet_rows) AS last_updated, sound.* EXCLUDE (workbook_id)
FROM workbook_headlines_of_raw_refresh_merge AS everyone
LEFT JOIN (SELECT workbook_id, arg_max(failed, run_date) AS failed_sheets
           FROM ingest_run_summary GROUP BY ALL) USING (workbook_id)
LEFT JOIN (FROM workbook_headlines_of_raw_refresh_merge
           ANTI JOIN withheld_workbooks USING (workbook_id)) AS sound
    ON sound.workbook_id = everyone.workbook_id
