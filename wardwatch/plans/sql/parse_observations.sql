SELECT partition_no, log_offset, observation_id, loinc_code, metric_value, event_time FROM decoded
