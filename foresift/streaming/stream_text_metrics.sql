WITH measured AS (
    SELECT post_id, created_at, regexp_extract_all(lower(body), '\pL+') AS words, len(words) AS n,
        len([s FOR s IN regexp_split_to_array(body, '[.!?]') IF regexp_matches(s, '\pL')]) AS sentences,
        list_sum([greatest(len(regexp_extract_all(w, '[aeiouy]+')), 1) FOR w IN words]) AS syllables,
        len([w FOR w IN words IF w IN ('bad', 'broken', 'slow', 'awful')]) AS toxic
    FROM support_posts
)
SELECT post_id, unnest(['flesch', 'toxicity']) AS metric_name, created_at,
    unnest([206.835 - 1.015 * n / sentences - 84.6 * syllables / n, toxic / n]) AS metric_value
FROM measured
WHERE n > 0
