SELECT
    member_name,
    CASE member_type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(member_type)
    END AS json_type,
    count(*) AS messages, min(logged_at) AS first_seen, max(logged_at) AS last_seen,
    member_name IN (
        'resourceType', 'id', 'status', 'code', 'subject', 'effectiveDateTime', 'valueQuantity'
    ) AS is_expected
FROM (
    SELECT logged_at,
        unnest(json_keys(document)) AS member_name,
        unnest(json_type(document, '$.*')) AS member_type
    FROM decoded
)
GROUP BY ALL
