SELECT
    partition_no, log_offset, patient_key, observation_id, loinc_code, metric_value, event_time,
    display_name,
    CASE
        WHEN metric_value <= critical_low THEN 'critical_low'
        WHEN metric_value >= critical_high THEN 'critical_high'
        WHEN metric_value < normal_low THEN 'low'
        WHEN metric_value > normal_high THEN 'high'
    END AS band
FROM decoded JOIN metric_codes USING (loinc_code)
WHERE band IS NOT NULL
