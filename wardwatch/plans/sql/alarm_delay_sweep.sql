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
), episodes AS (
    SELECT
        patient_key, anomaly_type, count(*) AS readings,
        (epoch_us(max(taken_at)) - epoch_us(min(taken_at))) / 1e6 AS seconds
    FROM numbered
    GROUP BY patient_key, anomaly_type, episode
)
SELECT
    anomaly_type, delay_seconds,
    count(*) FILTER (seconds >= delay_seconds) AS alarms,
    count(DISTINCT patient_key) FILTER (seconds >= delay_seconds) AS patients,
    count(*) FILTER (seconds < delay_seconds) AS silenced_episodes,
    sum(if(seconds < delay_seconds, readings, 0))::BIGINT AS silenced_readings
FROM (SELECT *, unnest([0, 2, 5, 10, 15, 30, 60]) AS delay_seconds FROM episodes)
GROUP BY ALL
