SELECT
    reading_id, patient_key, taken_at,
    count(*) OVER recent AS window_readings,
    avg(heart_rate) OVER recent AS mean_heart_rate,
    avg(spo2) OVER recent AS mean_spo2,
    heart_rate::BIGINT - min(heart_rate) OVER recent AS heart_rate_rise,
    max(spo2) OVER recent - spo2::BIGINT AS spo2_drop
FROM timeline
WINDOW recent AS (PARTITION BY patient_key ORDER BY taken_at RANGE INTERVAL 60 SECONDS PRECEDING)
