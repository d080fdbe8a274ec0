SELECT
    h.partition_no, h.log_offset, h.patient_key, h.event_time, h.metric_value AS heart_rate,
    s.metric_value AS spo2, s.event_time AS spo2_time,
    if(h.critical OR s.critical, 'CRITICAL', 'NORMAL') AS status
FROM decoded h
LEFT JOIN (FROM decoded WHERE loinc_code = '59408-5' AND metric_value IS NOT NULL) s
    ON s.patient_key = h.patient_key
    AND s.event_time >= h.event_time - INTERVAL 500 MILLISECONDS
    AND s.event_time <= h.event_time + INTERVAL 500 MILLISECONDS
WHERE h.loinc_code = '8867-4'
    AND h.patient_key IS NOT NULL AND h.metric_value IS NOT NULL AND h.event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY h.partition_no, h.log_offset
    ORDER BY abs(epoch_us(s.event_time) - epoch_us(h.event_time)), s.event_time, s.metric_value
) = 1
