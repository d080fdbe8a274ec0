SELECT
    partition_no, log_offset, patient_key,
    CASE
        WHEN document IS NULL THEN 'not_json_object'
        WHEN observation_id IS NULL THEN 'no_id'
        WHEN loinc_code IS NULL THEN 'no_code'
        WHEN metric_value IS NULL THEN 'no_value'
        WHEN event_time IS NULL THEN 'no_event_time'
    END AS reason,
    octet_length(raw_value)::INTEGER AS raw_bytes,
    critical AS still_critical
FROM decoded
WHERE reason IS NOT NULL
