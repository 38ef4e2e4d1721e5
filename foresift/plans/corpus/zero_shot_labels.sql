WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), entries AS (
    SELECT label, place, avg(v[place]) AS x FROM vectors, range(1, 65) AS places(place) WHERE label IS NOT NULL
    GROUP BY ALL
), means AS (
    SELECT label AS class, list(x ORDER BY place) AS q FROM entries GROUP BY label HAVING max(abs(x)) > 0
)
SELECT vec_id, first(class ORDER BY cosine DESC, class) AS predicted_label, max(cosine) AS similarity,
    exp(32 * similarity) / sum(exp(32 * cosine)) AS probability, predicted_label <> label AS is_error
FROM (SELECT vec_id, label, class, list_cosine_similarity(q, v) AS cosine FROM means, vectors)
GROUP BY vec_id, label
