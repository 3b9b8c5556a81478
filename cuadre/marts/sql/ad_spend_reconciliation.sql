-- uses: folded_entries
WITH campaign_days AS (
    SELECT workbook_id, spend_clp / (last_date - start_date + 1) AS daily_spend,
           unnest(generate_series(start_date, last_date, INTERVAL 1 DAY)) AS spend_date
    FROM (SELECT *, coalesce(end_date, DATE '2025-12-31') AS last_date FROM campaigns)
    WHERE isfinite(spend_clp) AND start_date <= last_date
), spent AS (
    SELECT workbook_id, date_trunc('month', spend_date)::DATE AS month_start,
           sum(daily_spend) AS spent_clp
    FROM campaign_days
    GROUP BY ALL
), booked AS (
    SELECT workbook_id, month_start, coalesce(sum(amount_clp), 0) AS entered_clp
    FROM folded_entries
    WHERE entry_type = 'expense' AND folded_category = 'publicidad' AND month_start IS NOT NULL
    GROUP BY ALL
)
SELECT workbook_id, month_start, coalesce(spent_clp, 0) AS campaign_clp,
       coalesce(entered_clp, 0) AS booked_clp,
       CASE WHEN spent_clp IS NULL THEN 'booked_only'
            WHEN entered_clp IS NULL THEN 'campaign_only'
            ELSE 'both'
       END AS status
FROM spent FULL JOIN booked USING (workbook_id, month_start)
