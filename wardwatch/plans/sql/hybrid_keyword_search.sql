WITH texts AS MATERIALIZED (
    SELECT point_id, regexp_extract_all(payload.context, '[A-Za-z0-9]+') AS words
    FROM anomaly_points WHERE len(words) > 0
), postings AS (
    SELECT point_id, size, term, count(*) AS uses, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT point_id, len(words) AS size, lower(unnest(words)) AS term FROM texts)
    GROUP BY point_id, size, term
), asked AS (
    SELECT DISTINCT request_id, lower(unnest(regexp_extract_all(question, '[A-Za-z0-9]+'))) AS term
    FROM search_requests
), by_words AS (
    SELECT request_id, point_id,
        row_number() OVER (PARTITION BY request_id ORDER BY round(sum(
            ln(1 + (total - holders + 0.5) / (holders + 0.5)) * uses * 2.2
                / (uses + 1.2 * (0.25 + 0.75 * size / mean_size))
        ), 6) DESC, point_id)::INTEGER AS word_rank
    FROM asked JOIN postings USING (term),
        (SELECT count(*) AS total, avg(len(words)) AS mean_size FROM texts)
    GROUP BY request_id, point_id
    QUALIFY word_rank <= 50
), by_meaning AS (
    SELECT request_id, point_id,
        row_number() OVER (PARTITION BY request_id ORDER BY score DESC, point_id)::INTEGER
            AS vector_rank
    FROM similarities
    QUALIFY vector_rank <= 50
), fused AS (
    SELECT *, coalesce(1 / (60 + word_rank), 0) + coalesce(1 / (60 + vector_rank), 0) AS score
    FROM by_words FULL JOIN by_meaning USING (request_id, point_id)
)
SELECT
    request_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 12) DESC, point_id)::INTEGER
        AS hit_no,
    point_id, word_rank, vector_rank, score
FROM fused
QUALIFY hit_no <= 10
