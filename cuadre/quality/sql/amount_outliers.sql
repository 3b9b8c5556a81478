-- uses: conform_and_tag
SELECT *, CASE WHEN 100 * amount_clp < median_clp THEN 'low'
               WHEN amount_clp > 50 * median_clp THEN 'high'
          END AS direction
FROM (SELECT workbook_id, entry_type, row_num, amount_clp,
             median(amount_clp) OVER (PARTITION BY workbook_id, entry_type) AS median_clp
      FROM conform_and_tag
      WHERE amount_clp > 0)
WHERE direction IS NOT NULL
