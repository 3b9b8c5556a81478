-- uses: monthly_sales
SELECT workbook_id, month_start, revenue,
       CASE WHEN month_ago > 0 THEN (revenue - month_ago) / month_ago END AS mom_growth,
       CASE WHEN year_ago > 0 THEN (revenue - year_ago) / year_ago END AS yoy_growth, trailing_12
FROM (SELECT *, lag(revenue) OVER series AS month_ago, lag(revenue, 12) OVER series AS year_ago,
             sum(revenue) OVER (series ROWS 11 PRECEDING) AS trailing_12
      FROM monthly_sales
      WINDOW series AS (PARTITION BY workbook_id ORDER BY month_start))
