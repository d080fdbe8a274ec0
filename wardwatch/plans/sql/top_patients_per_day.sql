SELECT
    reading_date,
    row_number() OVER (PARTITION BY reading_date ORDER BY critical_readings DESC, patient_key)
        ::INTEGER AS place,
    patient_key, readings, critical_readings, critical_readings / readings AS critical_share
FROM (
    SELECT taken_at::DATE AS reading_date, patient_key, count(*) AS readings,
        count(*) FILTER (critical) AS critical_readings
    FROM timeline GROUP BY ALL
)
WHERE critical_readings > 0
QUALIFY place <= 5
