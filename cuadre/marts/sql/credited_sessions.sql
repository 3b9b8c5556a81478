-- uses: all_sales
SELECT campaign_id, sessions.*
FROM all_sales AS sessions
JOIN campaigns
    ON campaigns.workbook_id = sessions.workbook_id
   AND trim(regexp_replace(lower(campaigns.channel), '[\t-\r\x85\pZ]+', ' ', 'g')) = sessions.channel
   AND transaction_date BETWEEN start_date AND coalesce(end_date, transaction_date)
QUALIFY row_number() OVER (PARTITION BY sessions.workbook_id, row_num
                           ORDER BY start_date DESC, campaign_id) = 1
