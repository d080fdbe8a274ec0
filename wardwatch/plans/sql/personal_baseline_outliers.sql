SELECT
    reading_id, channel, patient_key, raw_value, baseline,
    greatest(median(abs(raw_value - baseline)) OVER series, 1) AS spread,
    (raw_value - baseline) / spread AS deviation,
    critical AS is_critical
FROM (
    SELECT *, median(raw_value::DOUBLE) OVER (PARTITION BY patient_key, channel) AS baseline
    FROM channel_values
)
WINDOW series AS (PARTITION BY patient_key, channel)
QUALIFY count(*) OVER series >= 30 AND abs(raw_value - baseline) > 5 * spread
