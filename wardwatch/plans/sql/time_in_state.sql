WITH holds AS (
    SELECT *, least(
        lead(taken_at) OVER (PARTITION BY patient_key ORDER BY taken_at, reading_id),
        taken_at + INTERVAL 5 SECONDS
    ) AS held_until
    FROM timeline
), shares AS (
    SELECT *,
        epoch_us(least(held_until, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(taken_at, hour_start)) AS held
    FROM (SELECT *, date_trunc('hour', taken_at) + to_hours(unnest([0, 1])) AS hour_start FROM holds)
)
SELECT
    patient_key, hour_start, sum(held)::BIGINT AS monitored_us,
    sum(if(critical, held, 0))::BIGINT AS critical_us,
    critical_us / monitored_us AS critical_share
FROM shares
WHERE held > 0
GROUP BY patient_key, hour_start
