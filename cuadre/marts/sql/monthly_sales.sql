-- Every month from a workbook's first sale to its last.
-- uses: past_sales
SELECT workbook_id, month_start, count(row_num) AS sale_rows, coalesce(sum(price_clp), 0) AS revenue
FROM (SELECT workbook_id,
             unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
                 AS month_start
      FROM past_sales
      GROUP BY workbook_id)
LEFT JOIN past_sales USING (workbook_id, month_start)
GROUP BY ALL
