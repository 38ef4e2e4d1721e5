WITH pieces AS (
    SELECT post_id, regexp_extract_all(unnest(regexp_split_to_array(body, '[.!?\n]')), '\pL+') AS words
    FROM support_posts
), sentences AS (
    SELECT post_id, len([w FOR w IN words IF lower(w) IN ('good', 'great', 'thanks', 'love')]) AS p,
        len([w FOR w IN words IF lower(w) IN ('bad', 'broken', 'slow', 'awful')]) AS m,
        if(p + m = 0, 0, (p - m) / (p + m)) AS score, score * (p + m) AS weighted
    FROM pieces
    WHERE len(words) > 0
)
SELECT post_id, count(score)::INT AS n_sentences, min(score) AS score_min, max(score) AS score_max,
    avg(score) AS score_mean, stddev_pop(score) AS score_std, min(weighted) AS weighted_min,
    max(weighted) AS weighted_max, avg(weighted) AS weighted_mean, stddev_pop(weighted) AS weighted_std
FROM support_posts
LEFT JOIN sentences USING (post_id)
GROUP BY post_id
