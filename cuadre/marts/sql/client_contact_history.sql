-- uses: session_contacts
WITH daily AS (
    SELECT workbook_id, client_key, kind, transaction_date, arg_max(contact, row_num) AS contact
    FROM session_contacts
    WHERE kind <> 'rut' AND contact IS NOT NULL AND client_key IS NOT NULL
      AND transaction_date IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT * FROM daily
    QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY workbook_id, client_key, kind
                                                        ORDER BY transaction_date)
)
SELECT workbook_id, client_key, kind, (row_number() OVER in_time)::INT AS version, contact,
       transaction_date AS valid_from, lead(transaction_date) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY workbook_id, client_key, kind ORDER BY transaction_date)
