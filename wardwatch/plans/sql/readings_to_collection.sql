SELECT
    observation_id, anomaly_type, metric_value,
    coalesce(
        replace(strftime(make_timestamp(epoch_us(taken_at)), '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''),
        'None'
    ) AS event_time,
    'Patient anomaly detected: ' || anomaly_type || '. The patient''s ' || measure || ' was '
        || metric_value || ' at ' || event_time || '.' AS context,
    384 AS dimensions
FROM (
    SELECT 'hr-' || reading_id AS observation_id, 'Tachycardia' AS anomaly_type,
        'Heart rate' AS measure, heart_rate AS metric_value, taken_at
    FROM monitor_readings WHERE heart_rate >= 110
    UNION ALL
    SELECT 'spo2-' || reading_id, 'Hypoxemia', 'SpO2', spo2, taken_at
    FROM monitor_readings WHERE spo2 <= 89
)
