WITH ranked AS (
    SELECT *, count(*) OVER model AS total, rank() OVER (model ORDER BY score) - 1 AS r
    FROM (SELECT DISTINCT request_id, deployment_id, model_name, score, actual FROM prediction_log)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND actual IN (0, 1)
    WINDOW model AS (PARTITION BY deployment_id, model_name)
), bins AS (
    SELECT deployment_id, model_name, greatest(1, ceil(30 * r / greatest(total - 1, 1))) AS bin, count(*) AS members,
        sum(actual) AS observed, sum(score) AS expected
    FROM ranked
    GROUP BY ALL
)
SELECT deployment_id, model_name, sum(members)::BIGINT AS n, (count(*) FILTER (expected > 0))::INT AS n_bins,
    sum((observed - expected) ** 2 / nullif(expected, 0)) AS chi_square, sum(observed)::BIGINT AS observed_total,
    sum(expected) AS expected_total
FROM bins
GROUP BY ALL
