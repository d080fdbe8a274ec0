SELECT
    partition_no, log_offset, patient_key, lenient_code AS loinc_code, lenient_value, event_time,
    if(strict_code = lenient_code, 'value', 'code') AS cause
FROM (
    SELECT
        partition_no, log_offset, patient_key, event_time, loinc_code AS strict_code,
        list_filter(
            list_transform(document ->> '$.code.coding[*].code', lambda code: trim(code, ' ')),
            lambda code: code IN ('8867-4', '59408-5')
        )[1] AS lenient_code,
        CASE WHEN json_type(document, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match(document ->> '$.valueQuantity.value', '-?\d+(\.\d+)?')
            THEN try_cast(document ->> '$.valueQuantity.value' AS DOUBLE)
        END AS lenient_value
    FROM decoded WHERE NOT critical
)
WHERE (lenient_code = '8867-4' AND lenient_value >= 110)
    OR (lenient_code = '59408-5' AND lenient_value <= 89)
