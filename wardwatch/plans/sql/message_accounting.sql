SELECT
    logged_at::DATE AS log_date,
    count(*) AS messages,
    count(*) FILTER (outcome = 'unreadable') AS unreadable,
    count(*) FILTER (outcome = 'other') AS other_metric,
    count(*) FILTER (outcome = 'normal') AS not_critical,
    count(*) FILTER (outcome = '8867-4') AS tachycardia,
    count(*) FILTER (outcome = '59408-5') AS hypoxemia,
    count(*) FILTER (critical AND event_time IS NULL) AS anomalies_without_time
FROM (
    SELECT *, CASE
        WHEN loinc_code IS NULL OR metric_value IS NULL THEN 'unreadable'
        WHEN loinc_code NOT IN ('8867-4', '59408-5') THEN 'other'
        WHEN critical THEN loinc_code
        ELSE 'normal'
    END AS outcome
    FROM decoded
)
GROUP BY ALL
