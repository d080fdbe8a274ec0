SELECT DISTINCT observation_id, loinc_code, metric_value, event_time
FROM decoded WHERE critical AND event_time IS NOT NULL
