-- uses: monthly_pnl monthly_pnl_of_raw_refresh_merge
SELECT workbook_id, month_start,
       CASE WHEN older.revenue IS NULL THEN 'inserted'
            WHEN newer.revenue IS NULL THEN 'deleted'
            WHEN greatest(abs(newer.revenue - older.revenue), abs(newer.expenses - older.expenses),
                          abs(newer.withdrawals - older.withdrawals)) > 0.005 THEN 'updated'
            ELSE 'unchanged'
       END AS action,
       newer.revenue, newer.expenses, newer.withdrawals, older.net_margin AS old_net_margin,
       newer.net_margin
FROM (SELECT coalesce(older.workbook_id, newer.workbook_id) AS workbook_id,
             coalesce(older.month_start, newer.month_start) AS month_start, older, newer
      FROM monthly_pnl AS older
      FULL JOIN monthly_pnl_of_raw_refresh_merge AS newer
          ON newer.workbook_id = older.workbook_id
         AND newer.month_start IS NOT DISTINCT FROM older.month_start)
