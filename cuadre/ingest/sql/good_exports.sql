SELECT export_id, workbook_id, exported_at, document ->> 'sheet_name' AS sheet_name,
       [[coalesce(cell, '') FOR cell IN json_extract_string(line, '$[*]')]
        FOR line IN json_extract(document, '$.values[*]')] AS grid
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document FROM sheet_exports)
WHERE json_type(document, '$.sheet_name') = 'VARCHAR'
  AND json_type(document, '$.values') = 'ARRAY'
  AND list_has_all(['ARRAY'], json_type(document, '$.values[*]'))
