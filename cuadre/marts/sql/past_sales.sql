-- uses: all_sales
SELECT * FROM all_sales WHERE year(transaction_date) BETWEEN 2000 AND 2025
