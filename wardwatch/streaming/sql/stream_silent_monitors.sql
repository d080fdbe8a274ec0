SELECT
    patient_key, event_time AS last_seen_at,
    lead(event_time) OVER (PARTITION BY patient_key ORDER BY event_time) AS resumed_at,
    epoch_us(resumed_at) - epoch_us(event_time) AS silent_us
FROM (
    SELECT DISTINCT patient_key, event_time
    FROM decoded WHERE patient_key IS NOT NULL AND event_time <= logged_at + INTERVAL 5 MINUTES
)
QUALIFY coalesce(resumed_at, max(event_time) OVER ()) > event_time + INTERVAL 60 SECONDS
