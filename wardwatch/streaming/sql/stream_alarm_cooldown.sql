WITH RECURSIVE causes AS MATERIALIZED (
    SELECT patient_key, loinc_code, metric_value, event_time
    FROM decoded WHERE critical AND patient_key IS NOT NULL AND event_time IS NOT NULL
), alarms AS (
    SELECT patient_key, loinc_code, min(event_time) AS raised_at FROM causes GROUP BY ALL
    UNION ALL
    SELECT patient_key, loinc_code, min(event_time)
    FROM alarms JOIN causes USING (patient_key, loinc_code)
    WHERE event_time >= raised_at + INTERVAL 60 SECONDS
    GROUP BY patient_key, loinc_code
)
SELECT
    patient_key, if(loinc_code = '8867-4', 'Tachycardia', 'Hypoxemia') AS anomaly_type, raised_at,
    count(*) AS messages,
    if(loinc_code = '8867-4', max(metric_value), min(metric_value)) AS worst_value
FROM alarms JOIN causes USING (patient_key, loinc_code)
WHERE event_time >= raised_at AND event_time < raised_at + INTERVAL 60 SECONDS
GROUP BY patient_key, loinc_code, raised_at
