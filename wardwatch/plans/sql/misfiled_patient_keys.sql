SELECT
    patient_id, patient_key,
    count(*) AS messages,
    count(*) FILTER (critical) AS critical_messages,
    max(logged_at) AS last_seen,
    CASE
        WHEN coalesce(trim(patient_key), '') = '' THEN 'missing'
        WHEN upper(trim(patient_key)) = upper(trim(patient_id)) THEN 'spelling'
        WHEN upper(trim(patient_id)) IN ('UNASSIGNED', 'PAT-00000001') THEN 'placeholder_subject'
        WHEN upper(trim(patient_key)) IN ('UNASSIGNED', 'PAT-00000001') THEN 'placeholder_key'
        ELSE 'other_patient'
    END AS fault
FROM (
    SELECT *, substr(document ->> '$.subject.reference', 9) AS patient_id
    FROM decoded
    WHERE starts_with(document ->> '$.subject.reference', 'Patient/')
)
WHERE patient_key IS DISTINCT FROM patient_id
GROUP BY patient_id, patient_key
