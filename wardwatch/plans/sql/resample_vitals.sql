SELECT
    patient_key, make_timestamp(grid_us) AS grid_time,
    last(heart_rate ORDER BY taken_at, reading_id) FILTER (heart_rate IS NOT NULL) AS heart_rate,
    last(spo2 ORDER BY taken_at, reading_id) FILTER (spo2 IS NOT NULL) AS spo2
FROM (
    SELECT *, (epoch_us(taken_at) // 5000000 + unnest(range(-1, 8))) * 5000000 AS grid_us
    FROM timeline WHERE heart_rate IS NOT NULL OR spo2 IS NOT NULL
)
WHERE grid_us - epoch_us(taken_at) BETWEEN 0 AND 29999999
GROUP BY patient_key, grid_us
