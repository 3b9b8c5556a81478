-- The ledger with its names and labels folded.
-- uses: conform_and_tag
SELECT *, date_trunc('month', transaction_date)::DATE AS month_start,
       entry_type IN ('tattoo', 'art', 'makeup') AS is_sale,
       nullif(trim(regexp_replace(
           lower(COLUMNS('^(client_(name|rut|phone|email)|acquisition_channel|style|payment_method|business|category)$')),
           '[\t-\r\x85\pZ]+', ' ', 'g')), '') AS "folded_\1"
FROM conform_and_tag
