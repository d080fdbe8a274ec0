SELECT patient_key, loinc_code, metric_value, event_time, partition_no, log_offset,
    critical AS is_critical
FROM decoded
WHERE patient_key IS NOT NULL AND loinc_code IS NOT NULL AND metric_value IS NOT NULL
    AND event_time <= logged_at + INTERVAL 5 MINUTES
QUALIFY row_number() OVER (
    PARTITION BY patient_key, loinc_code
    ORDER BY event_time DESC, logged_at DESC, partition_no DESC, log_offset DESC
) = 1
