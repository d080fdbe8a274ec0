SELECT
    observation_id,
    count(DISTINCT (loinc_code, metric_value, event_time)) AS readings,
    count(*) AS stored_rows,
    make_timestamp(min(epoch_us(event_time))) AS first_time,
    make_timestamp(max(epoch_us(event_time))) AS last_time
FROM stored_anomalies
WHERE observation_id IS NOT NULL
GROUP BY ALL
HAVING readings > 1
