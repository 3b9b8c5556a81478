-- uses: visit_dates
SELECT workbook_id, client_key, count(*) AS visit_days,
       median(visit_date - previous_date) AS median_gap,
       max(visit_date - previous_date)::INT AS max_gap,
       (DATE '2025-12-31' - max(visit_date))::INT AS days_inactive,
       days_inactive > 2 * median_gap AS overdue
FROM visit_dates
GROUP BY workbook_id, client_key
HAVING count(*) >= 2
