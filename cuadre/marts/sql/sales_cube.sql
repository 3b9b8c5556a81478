-- uses: all_sales
SELECT workbook_id, grouping(year, business_line, folded_payment_method)::INT AS rolled_up, year,
       business_line, folded_payment_method AS payment_method, count(*) AS sale_rows,
       coalesce(sum(price_clp), 0) AS revenue, avg(price_clp) AS mean_price,
       count(DISTINCT client_key) AS client_count
FROM (SELECT *, year(transaction_date)::INT AS year FROM all_sales)
GROUP BY workbook_id, CUBE (year, business_line, folded_payment_method)
