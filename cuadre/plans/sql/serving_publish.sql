-- uses: monthly_pnl loyal_clients churn_risk channel_performance campaign_roas seasonality
SELECT mart, workbook_id, count(*) AS row_count, DATE '2025-12-31' AS last_updated
FROM (SELECT 'monthly_pnl' AS mart, workbook_id FROM monthly_pnl
      UNION ALL SELECT 'loyal_clients', workbook_id FROM loyal_clients
      UNION ALL SELECT 'churn_risk', workbook_id FROM churn_risk
      UNION ALL SELECT 'channel_performance', workbook_id FROM channel_performance
      UNION ALL SELECT 'campaign_roas', workbook_id FROM campaign_roas
      UNION ALL SELECT 'seasonality', workbook_id FROM seasonality)
GROUP BY mart, workbook_id
