SELECT
    patient_key, loinc_code, date_trunc('hour', event_time) AS event_hour,
    count(*) AS readings, count(*) FILTER (critical) AS critical_readings,
    min(metric_value) AS min_value, max(metric_value) AS max_value, avg(metric_value) AS mean_value
FROM (
    SELECT DISTINCT patient_key, observation_id, loinc_code, metric_value, event_time, critical
    FROM decoded
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
