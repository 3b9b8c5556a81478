-- uses: folded_entries
SELECT workbook_id, entry_type, row_num, transaction_date,
       CASE WHEN is_sale THEN amount_clp ELSE -amount_clp END AS signed_clp,
       row_number() OVER in_order AS entry_number,
       coalesce(sum(signed_clp) OVER in_order, 0) AS balance_clp
FROM folded_entries
WINDOW in_order AS (PARTITION BY workbook_id
                    ORDER BY transaction_date NULLS LAST, entry_type, row_num)
