SELECT *, if(trim(source_text, ' ') <> '', 'embedded', 'no_text') AS status
FROM (
    SELECT 'point' AS kind, point_id AS item_id, payload.context AS source_text FROM anomaly_points
    UNION ALL
    SELECT 'request', request_id, question FROM search_requests
)
