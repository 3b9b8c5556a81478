-- uses: visit_dates client_channels
WITH waits AS (
    SELECT channel, (coalesce(next_date, DATE '2025-12-31') - visit_date)::INT AS days,
           next_date IS NOT NULL AS has_returned
    FROM visit_dates JOIN client_channels USING (workbook_id, client_key)
    WHERE previous_date IS NULL
), steps AS (
    SELECT channel, days,
           (SELECT count(*) FROM waits WHERE channel = step.channel AND days >= step.days) AS at_risk,
           count(*) AS returned
    FROM waits AS step
    WHERE has_returned
    GROUP BY channel, days
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY channel ORDER BY days) AS survival
FROM steps
