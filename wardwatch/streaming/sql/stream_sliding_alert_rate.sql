SELECT
    window_start, loinc_code, count(*) AS readings,
    count(*) FILTER (critical) AS critical_readings,
    critical_readings / readings AS critical_share,
    count(DISTINCT patient_key) FILTER (critical) AS critical_patients
FROM (
    SELECT *, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM decoded
    WHERE loinc_code IN ('8867-4', '59408-5') AND metric_value IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY window_start, loinc_code
