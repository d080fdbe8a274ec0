SELECT
    if(instant < TIMESTAMP '2026-02-09', 'archive', 'table') AS kept_in,
    NULL::BIGINT AS point_id, observation_id, loinc_code, metric_value, instant AS event_time
FROM (SELECT *, make_timestamp(epoch_us(event_time)) AS instant FROM stored_anomalies)
UNION ALL
SELECT 'collection', point_id, payload.observation_id, NULL, payload.metric_value, instant
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(payload.event_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
            THEN try_cast(payload.event_time AS TIMESTAMP)
        END AS instant
    FROM anomaly_points
)
WHERE instant IS NULL OR instant >= TIMESTAMP '2026-02-09'
