WITH vectors AS MATERIALIZED (
    SELECT * REPLACE (embedding::DOUBLE[] AS embedding)
    FROM (
        SELECT request_id, embedding FROM search_requests
        UNION ALL BY NAME
        SELECT upsert_no, point_id, embedding, payload.context AS context FROM point_upserts
    )
    WHERE len(embedding) = 384
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
)
SELECT DISTINCT
    r.request_id, w.upsert_no, w.point_id,
    round(list_cosine_similarity(r.embedding, w.embedding), 6) AS score,
    w.context
FROM (FROM vectors WHERE request_id IS NOT NULL) r, (FROM vectors WHERE point_id IS NOT NULL) w
WHERE score >= 0.75
