-- uses: folded_entries
SELECT workbook_id, month_start, entry_type, is_sale, amount_clp,
       CASE WHEN is_sale THEN entry_type ELSE coalesce(business_line, 'shared') END AS business_line
FROM folded_entries
LEFT JOIN business_map ON business_map.business = folded_business
