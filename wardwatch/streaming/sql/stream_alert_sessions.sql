WITH marked AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY patient_key ORDER BY event_time)
            + INTERVAL 30 SECONDS AS opens
    FROM decoded WHERE critical AND patient_key IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_key ORDER BY event_time) AS incident
    FROM marked
)
SELECT
    patient_key, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) FILTER (loinc_code = '8867-4') AS tachycardia_messages,
    count(*) FILTER (loinc_code = '59408-5') AS hypoxemia_messages,
    max(metric_value) FILTER (loinc_code = '8867-4') AS max_heart_rate,
    min(metric_value) FILTER (loinc_code = '59408-5') AS min_spo2
FROM numbered
GROUP BY patient_key, incident
