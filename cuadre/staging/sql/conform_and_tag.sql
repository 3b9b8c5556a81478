-- uses: stg_tatuajes stg_arte stg_maquillaje stg_gastos stg_retiros
SELECT workbook_id, row_num, 'tattoo' AS entry_type,
       * EXCLUDE (workbook_id, row_num)
         RENAME (tattoo_description AS description, tattoo_date AS transaction_date,
                 price_clp AS amount_clp, location_type AS location)
FROM stg_tatuajes
UNION ALL BY NAME
SELECT 'art' AS entry_type,
       * RENAME (sale_date AS transaction_date, artwork_description AS description,
                 price_clp AS amount_clp)
FROM stg_arte
UNION ALL BY NAME
SELECT 'makeup' AS entry_type, * RENAME (booking_date AS transaction_date, price_clp AS amount_clp)
FROM stg_maquillaje
UNION ALL BY NAME
SELECT 'expense' AS entry_type, * RENAME (expense_date AS transaction_date)
FROM stg_gastos
UNION ALL BY NAME
SELECT 'withdrawal' AS entry_type,
       * RENAME (withdrawal_date AS transaction_date, concept AS description, reason AS category)
FROM stg_retiros
