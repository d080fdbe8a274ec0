-- Each reading that has a patient and a time, once.
SELECT DISTINCT
    * REPLACE (make_timestamp(epoch_us(taken_at)) AS taken_at),
    coalesce(heart_rate >= 110 OR spo2 <= 89, false) AS critical
FROM monitor_readings
WHERE patient_key IS NOT NULL AND taken_at IS NOT NULL
