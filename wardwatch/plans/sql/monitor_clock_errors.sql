SELECT
    patient_key, logged_at::DATE AS log_date,
    count(*) AS timed_messages,
    count(*) FILTER (is_ahead) AS clock_ahead,
    count(*) FILTER (is_reset) AS clock_reset,
    count(*) FILTER ((is_ahead OR is_reset) AND critical) AS misdated_anomalies,
    max(epoch_us(event_time) - epoch_us(logged_at)) FILTER (is_ahead) AS max_lead_us
FROM (
    SELECT *,
        event_time > logged_at + INTERVAL 5 MINUTES AS is_ahead,
        event_time < logged_at - INTERVAL 30 DAYS AS is_reset
    FROM decoded
    WHERE patient_key IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
HAVING bool_or(is_ahead OR is_reset)
