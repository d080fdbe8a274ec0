-- Every message with its JSON object, its four fields and whether it is critical.
SELECT
    *,
    coalesce(
        (loinc_code = '8867-4' AND metric_value >= 110)
        OR (loinc_code = '59408-5' AND metric_value <= 89),
        false
    ) AS critical
FROM (
    SELECT
        *,
        document ->> '$.id' AS observation_id,
        document ->> '$.code.coding[0].code' AS loinc_code,
        CASE WHEN json_type(document, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(document ->> '$.valueQuantity.value' AS INTEGER)
        END AS metric_value,
        CASE
            WHEN regexp_full_match(time_text, '\d{4}-\d\d')
                THEN try_cast(time_text || '-01' AS TIMESTAMP)
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
                THEN try_cast(time_text AS TIMESTAMP)
            WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
                THEN make_timestamp(epoch_us(try_cast(time_text AS TIMESTAMPTZ)))
        END AS event_time
    FROM (
        SELECT
            *,
            CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document,
            document ->> '$.effectiveDateTime' AS time_text
        FROM (
            SELECT
                * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at),
                try(decode(raw_value)) AS body
            FROM observation_messages
        )
    )
)
