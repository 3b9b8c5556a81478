-- uses: monthly_pnl loyal_clients churn_risk channel_performance campaign_roas seasonality
SELECT workbook_id, coalesce(revenue, 0) AS revenue, coalesce(net_margin, 0) AS net_margin,
       coalesce(loyal_count, 0) AS loyal_count, coalesce(churn_count, 0) AS churn_count,
       coalesce(profitable_campaigns, 0) AS profitable_campaigns, top_channel,
       coalesce(strong_months, []) AS strong_months
FROM (SELECT workbook_id FROM raw_parquet_scan
      UNION SELECT workbook_id FROM sheet_rows
      UNION SELECT workbook_id FROM campaigns)
LEFT JOIN (SELECT workbook_id, sum(revenue) AS revenue, sum(net_margin) AS net_margin
           FROM monthly_pnl GROUP BY ALL) USING (workbook_id)
LEFT JOIN (SELECT workbook_id, count(*) AS loyal_count
           FROM loyal_clients GROUP BY ALL) USING (workbook_id)
LEFT JOIN (SELECT workbook_id, count(*) AS churn_count
           FROM churn_risk GROUP BY ALL) USING (workbook_id)
LEFT JOIN (SELECT workbook_id, count(*) AS profitable_campaigns
           FROM campaign_roas WHERE profitable GROUP BY ALL) USING (workbook_id)
LEFT JOIN (SELECT workbook_id, first(channel ORDER BY client_count DESC, channel) AS top_channel
           FROM channel_performance GROUP BY ALL) USING (workbook_id)
LEFT JOIN (SELECT workbook_id, list(month ORDER BY month) AS strong_months
           FROM seasonality WHERE verdict = 'strong' GROUP BY ALL) USING (workbook_id)
