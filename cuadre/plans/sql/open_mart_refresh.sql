-- uses: fct_revenue fct_revenue_of_raw_refresh_merge
SELECT year, month,
       CASE WHEN sum(old) = 0 THEN 'added'
            WHEN sum(new) = 0 THEN 'removed'
            WHEN bool_and(old = new) THEN 'kept'
            ELSE 'rewritten'
       END AS action,
       sum(old)::BIGINT AS old_rows, sum(new)::BIGINT AS sale_rows,
       coalesce(sum(new * price_clp), 0) AS revenue
FROM (SELECT * EXCLUDE (is_new), count_if(NOT is_new) AS old, count_if(is_new) AS new
      FROM (SELECT *, false AS is_new FROM fct_revenue
            UNION ALL SELECT *, true FROM fct_revenue_of_raw_refresh_merge)
      GROUP BY ALL)
GROUP BY year, month
