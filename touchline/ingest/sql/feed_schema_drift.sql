-- Key paths and value types in the answered documents.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT payload_id, entity, fetched_at, NULL::VARCHAR AS path, body::JSON AS node
    FROM feed_responses
    WHERE status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
    UNION ALL
    SELECT payload_id, entity, fetched_at, if(is_array, path || '[]', concat_ws('.', path, name)), child
    FROM (
        SELECT payload_id, entity, fetched_at, path, json_type(node) = 'ARRAY' AS is_array,
               unnest(json_keys(node)) AS name,
               unnest(json_extract(node, '$.*') || json_extract(node, '$[*]')) AS child
        FROM nodes
    )
)
SELECT entity, path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(*) AS occurrences, count(DISTINCT payload_id) AS payloads,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM nodes
WHERE path IS NOT NULL
GROUP BY 1, 2, 3
