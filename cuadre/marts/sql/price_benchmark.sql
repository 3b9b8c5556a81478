-- uses: all_sales
SELECT DISTINCT workbook_id, business_line, style, count(*) OVER own AS sale_rows,
       median(price_clp) OVER own AS median_price,
       quantile_cont(price_clp, 0.25) OVER market AS market_p25,
       median(price_clp) OVER market AS market_median,
       quantile_cont(price_clp, 0.75) OVER market AS market_p75,
       median_price / market_median AS price_index
FROM (SELECT * REPLACE (coalesce(folded_style, 'unknown') AS style) FROM all_sales)
WHERE price_clp > 0
WINDOW own AS (PARTITION BY workbook_id, business_line, style),
       market AS (PARTITION BY business_line, style)
