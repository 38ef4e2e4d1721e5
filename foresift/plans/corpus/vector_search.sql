WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), entries AS (
    SELECT label, place, avg(v[place]) AS x FROM vectors, range(1, 65) AS places(place) WHERE label IS NOT NULL
    GROUP BY ALL
), means AS (
    SELECT label AS query_label, list(x ORDER BY place) AS q FROM entries GROUP BY label HAVING max(abs(x)) > 0
), scored AS (
    SELECT query_label, vec_id, list_cosine_similarity(q, v) AS similarity FROM means, vectors
)
SELECT query_label, row_number() OVER (PARTITION BY query_label ORDER BY similarity DESC, vec_id)::INT AS hit_rank,
    vec_id, similarity
FROM scored
QUALIFY hit_rank <= 4
