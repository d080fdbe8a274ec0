WITH RECURSIVE steps AS MATERIALIZED (
    SELECT *,
        CASE WHEN taken_at <= lag(taken_at) OVER series + INTERVAL 30 SECONDS
            THEN lag(reading_id) OVER series
        END AS follows
    FROM channel_values
    WINDOW series AS (PARTITION BY patient_key, channel ORDER BY taken_at, reading_id)
), chain AS (
    SELECT *, raw_value::DOUBLE AS smoothed FROM steps WHERE follows IS NULL
    UNION ALL
    SELECT steps.*, 0.2 * steps.raw_value::DOUBLE + 0.8 * chain.smoothed
    FROM chain JOIN steps ON steps.follows = chain.reading_id AND steps.channel = chain.channel
)
SELECT reading_id, channel, patient_key, taken_at, raw_value, smoothed FROM chain
