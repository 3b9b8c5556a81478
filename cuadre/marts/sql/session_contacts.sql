-- uses: all_sales
WITH cleaned AS (
    SELECT *, upper(regexp_replace(client_rut, '[^0-9kK]', '', 'g')) AS id,
           regexp_replace(client_phone, '[^0-9]', '', 'g') AS digits
    FROM all_sales
), checked AS (
    SELECT *, 11 - list_sum([TRY_CAST(id[-2 - place] AS INT) * (2 + place % 6)
                             FOR place IN range(length(id) - 1)]) % 11 AS check_value
    FROM cleaned
)
SELECT * EXCLUDE (typed)
FROM (SELECT workbook_id, row_num, client_key, transaction_date,
             unnest(['rut', 'phone', 'email']) AS kind,
             unnest([folded_client_rut, folded_client_phone, folded_client_email]) AS typed,
             unnest([
                 CASE WHEN regexp_full_match(id, '\d{7,9}.') AND id[-1] = CASE check_value
                          WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE check_value::VARCHAR END
                      THEN id END,
                 CASE WHEN length(digits) >= 9 THEN right(digits, 9) END,
                 CASE WHEN folded_client_email LIKE '_%@%.%'
                       AND folded_client_email NOT LIKE '%@%@%'
                       AND folded_client_email NOT LIKE '% %'
                      THEN folded_client_email END]) AS contact
      FROM checked)
WHERE typed IS NOT NULL
