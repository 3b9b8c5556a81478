-- Each grid row once, with null cells as blanks.
SELECT DISTINCT * REPLACE (list_transform(cells, lambda cell: coalesce(cell, '')) AS cells),
       len(list_filter(cells, lambda cell: regexp_matches(cell, '[^\t-\r\x1c-\x1f\x85\pZ]'))) > 0
           AS is_filled
FROM sheet_rows
