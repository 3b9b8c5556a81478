-- Every raw row with its date and amount read.
-- uses: raw_cells
SELECT *,
       CASE WHEN contains(date_text, '/') THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE)
       END AS entry_date,
       CASE WHEN coalesce(date_text, '') = '' THEN 'blank'
            WHEN entry_date IS NULL THEN 'unreadable'
            ELSE 'ok'
       END AS date_status,
       CASE WHEN isfinite(number) AND regexp_full_match(
                bare, '[\s\v]*[+-]?(\d(_?\d)*(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?[\s\v]*')
            THEN number
       END AS amount,
       CASE WHEN coalesce(bare, '') = '' THEN 'blank'
            WHEN amount IS NULL THEN 'unreadable'
            ELSE 'ok'
       END AS amount_status
FROM (SELECT *, translate(amount_text, ',', '') AS bare,
             TRY_CAST(translate(amount_text, ',_', '') AS DOUBLE) AS number
      FROM raw_cells)
