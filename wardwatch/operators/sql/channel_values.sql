-- One row per measured value of the timeline.
SELECT reading_id, patient_key, taken_at, 'heart_rate' AS channel, 'Tachycardia' AS anomaly_type,
    heart_rate AS raw_value, heart_rate >= 110 AS critical
FROM timeline WHERE heart_rate IS NOT NULL
UNION ALL
SELECT reading_id, patient_key, taken_at, 'spo2', 'Hypoxemia', spo2, spo2 <= 89
FROM timeline WHERE spo2 IS NOT NULL
