WITH marked AS (
    SELECT *,
        lag(critical) OVER series AND taken_at <= lag(taken_at) OVER series + INTERVAL 30 SECONDS
            AS continues
    FROM channel_values
    WINDOW series AS (PARTITION BY patient_key, channel ORDER BY taken_at, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT TRUE)
        OVER (PARTITION BY patient_key, channel ORDER BY taken_at, reading_id) AS episode
    FROM marked WHERE critical
)
SELECT
    patient_key, anomaly_type, first(reading_id ORDER BY taken_at, reading_id) AS first_reading_id,
    min(taken_at) AS started_at, max(taken_at) AS ended_at, count(*) AS readings,
    if(anomaly_type = 'Tachycardia', max(raw_value), min(raw_value)) AS worst_value
FROM numbered
GROUP BY patient_key, anomaly_type, episode
