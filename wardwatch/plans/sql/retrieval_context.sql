WITH different AS (
    SELECT request_id, point_id, score, payload.context AS context
    FROM similarities
    WHERE context IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, context ORDER BY score DESC, point_id) = 1
), best AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, point_id) AS hit_no
    FROM different QUALIFY hit_no <= 5
)
SELECT
    request_id, question, count(point_id)::INTEGER AS passages,
    coalesce(list(point_id ORDER BY hit_no) FILTER (point_id IS NOT NULL), []) AS point_ids,
    coalesce(string_agg(context, chr(10) ORDER BY hit_no), '') AS context_block
FROM search_requests LEFT JOIN best USING (request_id)
GROUP BY ALL
