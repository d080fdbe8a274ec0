WITH candidates AS (
    SELECT 'Tachycardia' AS anomaly_type, 1 AS direction, unnest(range(100, 141, 5)) AS threshold
    UNION ALL
    SELECT 'Hypoxemia', -1, unnest(range(84, 95))
), steps AS (
    SELECT *, lag(raw_value) OVER (PARTITION BY patient_key, channel ORDER BY taken_at, reading_id)
        AS previous_value
    FROM channel_values
)
SELECT
    anomaly_type, threshold::INTEGER AS threshold,
    count(*) FILTER (flagged) AS flagged_readings,
    count(*) FILTER (flagged AND was_flagged IS NOT TRUE) AS alarms,
    count(DISTINCT patient_key) FILTER (flagged) AS patients
FROM (
    SELECT *,
        (raw_value - threshold) * direction >= 0 AS flagged,
        (previous_value - threshold) * direction >= 0 AS was_flagged
    FROM candidates LEFT JOIN steps USING (anomaly_type)
)
GROUP BY ALL
