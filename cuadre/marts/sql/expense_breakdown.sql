-- uses: folded_entries
SELECT *, amount_clp / nullif(sum(amount_clp) OVER budget, 0) AS share,
       (rank() OVER (budget ORDER BY round(amount_clp, 2) DESC))::INT AS spend_rank
FROM (SELECT workbook_id, year(transaction_date)::INT AS year, entry_type AS cashflow_type,
             coalesce(folded_category, 'unknown') AS category, count(*) AS entries,
             coalesce(sum(amount_clp), 0) AS amount_clp
      FROM folded_entries
      WHERE NOT is_sale
      GROUP BY ALL)
WINDOW budget AS (PARTITION BY workbook_id, year, cashflow_type)
