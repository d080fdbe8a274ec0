WITH steps AS (
    SELECT *, log_offset - 1 - lag(log_offset) OVER (PARTITION BY partition_no ORDER BY log_offset)
        AS gap
    FROM observation_messages
), top_keys AS (
    SELECT partition_no, patient_key AS top_patient, count(*) AS sent
    FROM observation_messages WHERE patient_key IS NOT NULL
    GROUP BY partition_no, patient_key
    QUALIFY row_number() OVER (PARTITION BY partition_no ORDER BY sent DESC, patient_key) = 1
)
SELECT
    partition_no, count(*) AS messages,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) FILTER (gap > 0) AS gaps,
    coalesce(sum(gap), 0)::BIGINT AS missing_offsets,
    coalesce(max(gap), 0) AS longest_gap,
    count(DISTINCT patient_key) AS patients,
    top_patient, coalesce(sent, 0) AS top_patient_messages
FROM steps LEFT JOIN top_keys USING (partition_no)
GROUP BY ALL
