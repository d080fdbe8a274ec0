SELECT
    partition_no, log_offset,
    CASE
        WHEN critical AND logged_at > event_time + INTERVAL 10 MINUTES THEN 'late_critical'
        WHEN critical THEN 'critical'
        WHEN observation_id IS NULL OR loinc_code IS NULL
            OR metric_value IS NULL OR event_time IS NULL THEN 'reject'
        ELSE 'routine'
    END AS route,
    observation_id, loinc_code, metric_value, event_time
FROM decoded
