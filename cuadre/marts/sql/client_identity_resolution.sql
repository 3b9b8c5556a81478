-- uses: dim_clients session_contacts
WITH RECURSIVE links AS (
    SELECT DISTINCT workbook_id, a.client_key AS reached, b.client_key AS beyond
    FROM session_contacts AS a JOIN session_contacts AS b USING (workbook_id, kind, contact)
    WHERE a.client_key <> b.client_key
), closure AS (
    SELECT workbook_id, client_key, visits, client_key AS reached FROM dim_clients
    UNION
    SELECT workbook_id, client_key, visits, beyond
    FROM closure JOIN links USING (workbook_id, reached)
)
SELECT workbook_id, client_key, identity_key, count(*) OVER person AS name_count,
       (sum(visits) OVER person)::BIGINT AS identity_visits, identity_visits >= 5 AS is_loyal
FROM (SELECT workbook_id, client_key, visits, min(reached) AS identity_key FROM closure GROUP BY ALL)
WINDOW person AS (PARTITION BY workbook_id, identity_key)
