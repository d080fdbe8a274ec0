SELECT
    patient_key, taken_at::DATE AS reading_date, count(*) AS readings,
    count(*) FILTER (critical) AS critical_readings,
    count(*) FILTER (heart_rate >= 110 AND spo2 <= 89) AS both_critical,
    median(heart_rate::DOUBLE) AS median_heart_rate, max(heart_rate) AS max_heart_rate,
    median(spo2::DOUBLE) AS median_spo2, min(spo2) AS min_spo2,
    round(nullif(corr(heart_rate, spo2), 'NaN'::DOUBLE), 6) AS correlation
FROM timeline
GROUP BY ALL
