-- uses: entries_by_line
WITH lines AS (
    SELECT workbook_id, month_start, line,
           coalesce(sum(amount_clp) FILTER (business_line = line AND is_sale), 0) AS revenue,
           coalesce(sum(amount_clp) FILTER (business_line = line AND NOT is_sale), 0) AS direct,
           coalesce(sum(amount_clp) FILTER (business_line NOT IN ('tattoo', 'art', 'makeup')), 0)
               AS pool
    FROM (SELECT *, unnest(['tattoo', 'art', 'makeup']) AS line FROM entries_by_line)
    WHERE entry_type <> 'withdrawal'
    GROUP BY ALL
)
SELECT workbook_id, month_start, line AS business_line, revenue, direct AS direct_expenses,
       CASE WHEN weights = 0 THEN pool / 3 ELSE pool * (greatest(revenue, 0) / weights) END
           AS allocated_expenses,
       revenue - direct - allocated_expenses AS margin
FROM (SELECT *, sum(greatest(revenue, 0)) OVER (PARTITION BY workbook_id, month_start) AS weights
      FROM lines)
