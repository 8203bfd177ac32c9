WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
),
grouped AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || digit)::INTEGER + 1, 1)
        FOR digit IN regexp_extract_all(bits, '.{5}')
    ], '') AS payload_digest,
    IF(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM grouped
