WITH stored AS (
    SELECT (observation_id, anomaly_type, metric_value, event_time) AS anomaly, count(*) AS n
    FROM stored_payloads GROUP BY ALL
), indexed AS (
    SELECT
        (payload.observation_id, payload.anomaly_type, payload.metric_value, payload.event_time)
            AS anomaly,
        count(*) AS n, min(point_id) AS first_point_id
    FROM anomaly_points GROUP BY ALL
)
SELECT
    anomaly[1] AS observation_id, anomaly[2] AS anomaly_type,
    anomaly[3] AS metric_value, anomaly[4] AS event_time,
    coalesce(stored.n, 0) AS stored_rows, coalesce(indexed.n, 0) AS points, first_point_id,
    CASE
        WHEN points = 0 THEN 'missing'
        WHEN stored_rows = 0 THEN 'orphan'
        WHEN points > stored_rows THEN 'surplus'
        ELSE 'ok'
    END AS finding
FROM stored FULL JOIN indexed USING (anomaly)
