WITH ranked AS (
    SELECT *, count(*) OVER model AS n, rank() OVER (model ORDER BY score) - 1 AS r
    FROM (SELECT DISTINCT request_id, deployment_id, model_name, score, actual FROM prediction_log)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND actual IN (0, 1)
    WINDOW model AS (PARTITION BY deployment_id, model_name)
)
SELECT deployment_id, model_name, n_bins, greatest(1, ceil(n_bins * r / greatest(n - 1, 1)))::INT AS bin,
    count(*) AS bin_weight, avg(actual) AS actual_mean, avg(score) AS predicted_mean,
    stddev_samp(score) AS predicted_std
FROM ranked, (VALUES (10), (60)) AS resolutions(n_bins)
GROUP BY ALL
