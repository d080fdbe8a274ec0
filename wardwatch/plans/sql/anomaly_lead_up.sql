SELECT
    reading_id, patient_key, taken_at,
    coalesce(list_transform(earlier, lambda r: r.heart_rate), []) AS heart_rates_before,
    coalesce(list_transform(earlier, lambda r: r.spo2), []) AS spo2_before,
    recovered_at
FROM (
    SELECT *,
        list_sort(list(struct_pack(taken_at, reading_id, heart_rate, spo2)) OVER (
            PARTITION BY patient_key ORDER BY epoch_us(taken_at)
            RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING
        )) AS earlier,
        min(taken_at) FILTER (NOT critical)
            OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_at
    FROM timeline
    WHERE heart_rate IS NOT NULL AND spo2 IS NOT NULL
    WINDOW series AS (PARTITION BY patient_key ORDER BY taken_at, reading_id)
    QUALIFY critical AND lag(critical) OVER series IS NOT TRUE
)
