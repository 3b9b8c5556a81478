-- uses: session_contacts
SELECT workbook_id, row_num, kind, contact, contact IS NOT NULL AS is_valid
FROM session_contacts
