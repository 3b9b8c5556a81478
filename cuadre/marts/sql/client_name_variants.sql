-- By brute force: cut the start that two names share, and see what one slip makes of the rest.
-- uses: dim_clients
WITH pairs AS (
    SELECT workbook_id, a.client_key AS key_a, b.client_key AS key_b, a.visits AS visits_a,
           b.visits AS visits_b,
           list_max([n FOR n IN range(length(a.client_key) + 1)
                     IF left(a.client_key, n) = left(b.client_key, n)]) AS shared
    FROM dim_clients AS a JOIN dim_clients AS b USING (workbook_id)
    WHERE a.client_key < b.client_key AND abs(length(a.client_key) - length(b.client_key)) <= 1
)
SELECT workbook_id, key_a, key_b, visits_a, visits_b
FROM (SELECT *, substr(key_a, shared + 1) AS a, substr(key_b, shared + 1) AS b FROM pairs)
WHERE substr(a, 2) = b OR a = substr(b, 2) OR substr(a, 2) = substr(b, 2)
   OR a[2] || a[1] || substr(a, 3) = b
