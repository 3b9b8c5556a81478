-- uses: monthly_pnl
SELECT * FROM monthly_pnl
