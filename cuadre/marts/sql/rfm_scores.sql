-- uses: past_sales
SELECT *,
       (1 + 5 * (rank() OVER (peers ORDER BY recency_days DESC) - 1) // count(*) OVER peers)::INT
           AS r_score,
       (1 + 5 * (rank() OVER (peers ORDER BY frequency) - 1) // count(*) OVER peers)::INT
           AS f_score,
       (1 + 5 * (rank() OVER (peers ORDER BY round(monetary, 2)) - 1) // count(*) OVER peers)::INT
           AS m_score
FROM (SELECT workbook_id, client_key,
             (DATE '2025-12-31' - max(transaction_date))::INT AS recency_days,
             count(*) AS frequency, coalesce(sum(price_clp), 0) AS monetary
      FROM past_sales
      WHERE client_key IS NOT NULL
      GROUP BY ALL)
WINDOW peers AS (PARTITION BY workbook_id)
