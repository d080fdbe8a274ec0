SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY score DESC, point_id)::INTEGER AS hit_no,
    point_id, score
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(payload.event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
            THEN epoch_us(try_cast(payload.event_time AS TIMESTAMP))
        END AS time_us
    FROM similarities
)
JOIN search_requests r USING (request_id)
WHERE (r.anomaly_type IS NULL OR payload.anomaly_type = r.anomaly_type)
    AND (min_value IS NULL OR payload.metric_value >= min_value)
    AND (max_value IS NULL OR payload.metric_value <= max_value)
    AND (from_time IS NULL OR time_us >= epoch_us(from_time))
    AND (to_time IS NULL OR time_us < epoch_us(to_time))
QUALIFY hit_no <= 10
