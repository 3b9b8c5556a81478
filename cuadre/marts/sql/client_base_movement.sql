-- The active base is counted directly here, not as a running total of the movements.
-- uses: visit_dates
SELECT workbook_id, month_start,
       count(*) FILTER (previous_date IS NULL AND last_day(visit_date) = last_day(month_start))
           AS new_clients,
       count(*) FILTER (coalesce(next_date - visit_date > 180, true)
                        AND last_day(visit_date + 181) = last_day(month_start)) AS lapsed,
       count(*) FILTER (visit_date - previous_date > 180
                        AND last_day(visit_date) = last_day(month_start)) AS won_back,
       count(DISTINCT client_key) FILTER (last_day(month_start) - visit_date BETWEEN 0 AND 180)
           AS active_clients
FROM (SELECT workbook_id,
             unnest(generate_series(date_trunc('month', min(visit_date)), DATE '2025-12-01',
                                    INTERVAL 1 MONTH))::DATE AS month_start
      FROM visit_dates
      GROUP BY workbook_id)
JOIN visit_dates USING (workbook_id)
GROUP BY workbook_id, month_start
