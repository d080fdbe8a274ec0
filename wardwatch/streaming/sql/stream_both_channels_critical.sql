SELECT DISTINCT
    h.patient_key, h.event_time AS heart_rate_time, h.metric_value AS heart_rate,
    s.event_time AS spo2_time, s.metric_value AS spo2
FROM decoded h JOIN decoded s USING (patient_key)
WHERE h.critical AND h.loinc_code = '8867-4' AND s.critical AND s.loinc_code = '59408-5'
    AND abs(epoch_us(h.event_time) - epoch_us(s.event_time)) <= 2000000
