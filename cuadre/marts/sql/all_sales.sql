-- uses: folded_entries
SELECT * RENAME (entry_type AS business_line, amount_clp AS price_clp,
                 folded_client_name AS client_key, folded_acquisition_channel AS channel)
FROM folded_entries
WHERE is_sale
