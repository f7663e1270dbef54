SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[5 * digit + 1 : 5 * digit + 5])::INT] FOR digit IN range(32)
       ], '') AS payload_digest,
       IF(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BITSTRING::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages
)
