SELECT
    patient_key, count(*) AS messages, count(DISTINCT partition_no) AS partitions_used,
    count(*) FILTER (setback > 0) AS out_of_order, max(setback) AS max_setback_us
FROM (
    SELECT *,
        max(epoch_us(event_time)) OVER (PARTITION BY patient_key, partition_no ORDER BY log_offset)
            - epoch_us(event_time) AS setback
    FROM decoded
    WHERE patient_key IS NOT NULL AND event_time <= logged_at + INTERVAL 5 MINUTES
)
GROUP BY ALL
