-- uses: staging_reconciliation_of_raw_refresh_merge check_required_columns
SELECT workbook_id FROM staging_reconciliation_of_raw_refresh_merge WHERE NOT strict_ok
UNION
SELECT workbook_id
FROM check_required_columns JOIN good_fetches USING (workbook_id, run_date, sheet_name)
WHERE next_run_date IS NULL
