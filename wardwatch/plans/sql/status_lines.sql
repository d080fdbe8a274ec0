SELECT
    reading_id, status,
    printf(
        '[KAFKA SENT][%-8s] HR: %3d bpm | SPO2: %3d%% | Timestamp: %s+00:00',
        status, heart_rate, spo2,
        replace(strftime(make_timestamp(epoch_us(taken_at)), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
    ) AS line
FROM (
    SELECT *, if(heart_rate >= 110 OR spo2 <= 89, 'CRITICAL', 'NORMAL') AS status
    FROM monitor_readings
)
