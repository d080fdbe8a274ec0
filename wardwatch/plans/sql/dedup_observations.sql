SELECT
    observation_id, loinc_code, metric_value, event_time, partition_no, log_offset, patient_key,
    count(*) OVER same AS deliveries,
    logged_at AS first_logged_at,
    max(logged_at) OVER same AS last_logged_at
FROM decoded
WHERE observation_id IS NOT NULL AND loinc_code IS NOT NULL
    AND metric_value IS NOT NULL AND event_time IS NOT NULL
WINDOW same AS (PARTITION BY observation_id, loinc_code, metric_value, event_time)
QUALIFY row_number() OVER (same ORDER BY logged_at, partition_no, log_offset) = 1
