-- uses: int_sales_unioned
SELECT workbook_id, row_num, business_line, description, location, payment_method
FROM int_sales_unioned
