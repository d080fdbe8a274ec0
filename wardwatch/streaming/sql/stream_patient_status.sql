SELECT
    patient_key, date_trunc('minute', event_time) AS window_start, count(*) AS messages,
    last(metric_value ORDER BY event_time, metric_value) FILTER (loinc_code = '8867-4')
        AS heart_rate,
    last(metric_value ORDER BY event_time, metric_value DESC) FILTER (loinc_code = '59408-5')
        AS spo2,
    if(bool_or(critical), 'CRITICAL', 'NORMAL') AS status
FROM decoded
WHERE loinc_code IN ('8867-4', '59408-5')
    AND patient_key IS NOT NULL AND metric_value IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
