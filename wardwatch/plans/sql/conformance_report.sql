SELECT log_date, rule_name, count(*) AS violations, messages
FROM (
    SELECT
        logged_at::DATE AS log_date,
        count(*) OVER (PARTITION BY logged_at::DATE) AS messages,
        unnest(if(document IS NULL, ['not_json_object'], [
            if((document ->> '$.resourceType') = 'Observation', NULL, 'resource_type'),
            if((document ->> '$.status') = 'final', NULL, 'status'),
            if((document ->> '$.subject.reference') = 'Patient/' || patient_key, NULL, 'subject'),
            if(unit_code IS NOT NULL, NULL, 'unknown_code'),
            if(unit_code IS NULL OR (document ->> '$.valueQuantity.code') = unit_code, NULL, 'unit')
        ])) AS rule_name
    FROM decoded LEFT JOIN metric_codes USING (loinc_code)
)
WHERE rule_name IS NOT NULL
GROUP BY ALL
