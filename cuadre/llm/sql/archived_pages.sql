WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY html) AS last_id,
        strlen(payload) >= 1000 AND page_id < last_id AS is_revisit
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, last_id, NULL) AS refers_to
FROM payloads
