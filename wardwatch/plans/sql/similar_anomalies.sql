SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY score DESC, point_id)::INTEGER AS hit_no,
    point_id, score, payload.*
FROM similarities
QUALIFY hit_no <= 10
