SELECT partition_no, log_offset, patient_key, observation_id, loinc_code, metric_value, event_time
FROM decoded WHERE critical
