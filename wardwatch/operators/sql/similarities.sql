-- The score of every usable search with every usable point.
WITH vectors AS MATERIALIZED (
    SELECT * REPLACE (embedding::DOUBLE[] AS embedding)
    FROM (
        SELECT request_id, embedding FROM search_requests
        UNION ALL BY NAME
        SELECT point_id, embedding, payload FROM anomaly_points
    )
    WHERE len(embedding) = 384
        AND len(list_filter(embedding, lambda x: isfinite(x))) = 384
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
)
SELECT r.request_id, p.point_id, p.payload,
    round(list_cosine_similarity(r.embedding, p.embedding), 6) AS score
FROM (FROM vectors WHERE request_id IS NOT NULL) r, (FROM vectors WHERE point_id IS NOT NULL) p
