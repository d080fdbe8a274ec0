-- The examples of the early warning, with what really happened next.
SELECT
    reading_id, patient_key, taken_at,
    count(*) FILTER (critical) OVER (
        PARTITION BY patient_key ORDER BY epoch_us(taken_at)
        RANGE BETWEEN 1 FOLLOWING AND 10000000 FOLLOWING
    ) >= 3 AS turns_critical
FROM timeline
QUALIFY heart_rate < 110 AND spo2 > 89
