SELECT
    partition_no, log_offset, coding_no::INTEGER AS coding_no,
    document ->> '$.resourceType' AS resource_type,
    observation_id,
    document ->> '$.status' AS status,
    codings[coding_no] ->> '$.system' AS coding_system,
    codings[coding_no] ->> '$.code' AS coding_code,
    codings[coding_no] ->> '$.display' AS coding_display,
    CASE WHEN starts_with(subject, 'Patient/') THEN substr(subject, 9) END AS patient_id,
    event_time,
    CASE WHEN json_type(document, '$.valueQuantity.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN try_cast(document ->> '$.valueQuantity.value' AS DOUBLE)
    END AS quantity_value,
    document ->> '$.valueQuantity.unit' AS unit_name,
    document ->> '$.valueQuantity.system' AS unit_system,
    document ->> '$.valueQuantity.code' AS unit_code
FROM (
    SELECT *, unnest(range(least(len(codings), 1), len(codings) + 1)) AS coding_no
    FROM (
        SELECT *,
            json_extract(document, '$.code.coding[*]') AS codings,
            document ->> '$.subject.reference' AS subject
        FROM decoded WHERE document IS NOT NULL
    )
)
