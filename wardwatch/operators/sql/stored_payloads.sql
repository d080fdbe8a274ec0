-- Each stored anomaly in the form of a point's payload.
SELECT
    *,
    'Patient anomaly detected: ' || anomaly_type || '. The patient''s '
        || if(anomaly_type = 'Tachycardia', 'Heart rate', 'SpO2')
        || ' was ' || metric_value || ' at ' || event_time || '.' AS context
FROM (
    SELECT
        observation_id,
        if(loinc_code = '8867-4', 'Tachycardia', 'Hypoxemia') AS anomaly_type,
        metric_value,
        coalesce(
            replace(
                strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d %H:%M:%S.%f'),
                '.000000', ''
            ),
            'None'
        ) AS event_time
    FROM stored_anomalies
)
