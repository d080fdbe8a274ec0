WITH marked AS (
    SELECT *,
        heart_rate = lag(heart_rate) OVER series AND spo2 = lag(spo2) OVER series
            AND taken_at <= lag(taken_at) OVER series + INTERVAL 30 SECONDS AS continues
    FROM timeline
    WINDOW series AS (PARTITION BY patient_key ORDER BY taken_at, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY patient_key ORDER BY taken_at, reading_id) AS run
    FROM marked
)
SELECT
    patient_key, first(reading_id ORDER BY taken_at, reading_id) AS first_reading_id,
    min(taken_at) AS started_at, max(taken_at) AS ended_at, count(*) AS readings,
    heart_rate, spo2, critical AS is_critical
FROM numbered
GROUP BY patient_key, run, heart_rate, spo2, critical
HAVING readings >= 20
