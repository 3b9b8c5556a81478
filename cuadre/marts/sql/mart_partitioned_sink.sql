-- uses: fct_revenue
SELECT year, month, count(*) AS sale_rows, count(DISTINCT workbook_id) AS workbooks,
       coalesce(sum(price_clp), 0) AS revenue
FROM fct_revenue
GROUP BY year, month
