WITH texts AS (
    SELECT quality, regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS t
    FROM documents
    JOIN labels USING (doc_id)
    WHERE text IS NOT NULL AND quality IN (0, 1)
), counted AS (
    SELECT ngram, count(*) FILTER (quality = 1) AS n_good, count(*) FILTER (quality = 0) AS n_bad,
        (n_good + 1) / (n_bad + 1) AS ratio
    FROM (SELECT quality, unnest(list_distinct(t || [t[i] || ' ' || t[i + 1] FOR i IN range(1, len(t))])) AS ngram
        FROM texts)
    GROUP BY ngram
    HAVING count(*) >= 5
)
SELECT side, row_number() OVER (PARTITION BY side ORDER BY ratio * direction, n_good + n_bad DESC, ngram)::INT
    AS ngram_rank,
    ngram, n_good, n_bad, ln(ratio * (SELECT (sum(1 - quality) + 2) / (sum(quality) + 2) FROM texts)) AS log_ratio
FROM counted, (VALUES ('good', -1), ('bad', 1)) AS sides(side, direction)
QUALIFY ngram_rank <= 50
