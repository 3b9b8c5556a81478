-- uses: past_sales
WITH members AS (
    SELECT workbook_id, client_key, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY workbook_id, cohort_month) AS cohort_size
    FROM past_sales
    WHERE client_key IS NOT NULL
    GROUP BY workbook_id, client_key
)
SELECT workbook_id, cohort_month,
       date_diff('month', cohort_month, month_start)::INT AS months_since, cohort_size,
       count(DISTINCT client_key) AS active_clients, active_clients / cohort_size AS retention,
       coalesce(sum(price_clp), 0) AS revenue
FROM past_sales JOIN members USING (workbook_id, client_key)
GROUP BY workbook_id, cohort_month, month_start, cohort_size
