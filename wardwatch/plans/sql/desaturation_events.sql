WITH judged AS MATERIALIZED (
    SELECT *,
        row_number() OVER series AS place,
        max(spo2) OVER (
            PARTITION BY patient_key ORDER BY taken_at RANGE INTERVAL 2 MINUTES PRECEDING
        ) - 4 AS ceiling,
        taken_at > lag(taken_at) OVER series + INTERVAL 30 SECONDS AS paused
    FROM timeline WHERE spo2 BETWEEN 1 AND 100
    WINDOW series AS (PARTITION BY patient_key ORDER BY taken_at, reading_id)
), falls AS (
    SELECT fall.patient_key, fall.place, coalesce(min(later.place), 1e18) AS recovery
    FROM (FROM judged WHERE spo2 <= ceiling) fall
    LEFT JOIN judged later ON later.patient_key = fall.patient_key AND later.place > fall.place
        AND if(later.paused, 101, later.spo2) > fall.ceiling
    GROUP BY ALL
), dips AS (
    FROM falls
    QUALIFY place >= coalesce(max(recovery) OVER (
        PARTITION BY patient_key ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0)
)
SELECT
    patient_key, arg_min(reading_id, judged.place) AS first_reading_id,
    min(taken_at) AS started_at, max(taken_at) AS ended_at, count(*) AS readings,
    min(spo2) AS lowest_spo2, min(spo2) <= 89 AS reached_limit
FROM dips JOIN judged USING (patient_key)
WHERE judged.place >= dips.place AND judged.place < recovery
GROUP BY patient_key, dips.place
HAVING ended_at >= started_at + INTERVAL 10 SECONDS
