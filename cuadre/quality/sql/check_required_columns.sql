-- uses: good_fetches
SELECT workbook_id, run_date, sheet_name,
       unnest([wanted FOR wanted IN required IF wanted NOT IN header]) AS missing_header
FROM good_fetches
