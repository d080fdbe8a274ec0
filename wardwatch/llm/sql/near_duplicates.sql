WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), elements AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 2, 2)),
            lambda place: array_to_string(words[place:place + 3], ' ')
        )) AS shingle
        FROM texts WHERE len(words) > 0
    )
), links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM elements one JOIN elements other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM texts
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT
    doc_id,
    (SELECT count(*) FROM elements WHERE elements.doc_id = reached.doc_id) AS n_shingles,
    min(other_id) AS component_id,
    doc_id = min(other_id) AS kept
FROM reached
GROUP BY doc_id
