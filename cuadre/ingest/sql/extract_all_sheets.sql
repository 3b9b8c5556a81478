-- uses: judged_fetches
SELECT workbook_id, run_date, sheet_name, table_name, status,
       CASE WHEN status = 'ok' THEN data_rows END AS data_rows
FROM judged_fetches
