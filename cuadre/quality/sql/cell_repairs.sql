-- uses: raw_cells
WITH habits(field, habit, pattern, rewritten) AS (VALUES
    ('date', 'year_first', '(\d{4})-(\d{1,2})-(\d{1,2})', '\3/\2/\1'),
    ('date', 'dashes', '(\d{1,2})-(\d{1,2})-(\d{4})', '\1/\2/\3'),
    ('date', 'month_first', '(\d{1,2})/(1[3-9]|[23]\d)/(\d{4})', '\2/\1/\3'),
    ('date', 'short_year', '(\d{1,2})/(\d{1,2})/(\d\d)', '\1/\2/20\3'),
    ('date', 'time_of_day', '(\d{1,2}/\d{1,2}/\d{4}) \d{1,2}:\d\d', '\1'),
    ('amount', 'currency_sign', '\$ ?(\d[\d,]*)', '\1'),
    ('amount', 'thousands_point', '(-?[1-9]\d?\d?)\.(\d{3})', '\1,\2'),
    ('amount', 'millions_points', '(-?[1-9]\d?\d?)\.(\d{3})\.(\d{3})', '\1,\2,\3'),
    ('amount', 'thousands_in_words', '(\d+) mil', '\1,000'),
    ('amount', 'brackets_for_minus', '\((\d[\d,]*)\)', '-\1')
), written AS (
    SELECT table_name, workbook_id, row_num, unnest(['date', 'amount']) AS field,
           unnest([date_text, amount_text]) AS raw_text
    FROM raw_cells
    WHERE is_entry
)
SELECT written.*, habit,
       regexp_replace(raw_text, '^[\s\v]*' || pattern || '[\s\v]*$', rewritten) AS suggested_text
FROM written JOIN habits USING (field)
WHERE suggested_text <> raw_text
  AND (field = 'amount' OR try_strptime(suggested_text, '%d/%m/%Y') IS NOT NULL)
