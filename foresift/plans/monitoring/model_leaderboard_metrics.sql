WITH ranked AS (
    SELECT *, count(*) OVER model AS total, rank() OVER (model ORDER BY score) AS low,
        count(*) OVER (model ORDER BY score) AS high, avg(actual) OVER (model ORDER BY score DESC) AS precise
    FROM (SELECT DISTINCT request_id, deployment_id, model_name, score, actual FROM prediction_log)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND actual IN (0, 1)
    WINDOW model AS (PARTITION BY deployment_id, model_name)
), metrics AS (
    SELECT deployment_id, model_name, count(*) AS n, nullif(nullif(sum(actual), 0), n) AS positives,
        (sum(actual * (low + high) / 2) - positives * (positives + 1) / 2) / (positives * (n - positives)) AS auc,
        sum(actual * precise) / positives AS average_precision, avg((score - actual) ** 2 ORDER BY score) AS brier,
        1 - brier / (positives / n * (1 - positives / n)) AS brier_skill,
        avg(actual) FILTER (high >= 1 + ceil(0.9 * (total - 1))) AS rate_top_10,
        avg(actual) FILTER (high >= 1 + ceil(0.95 * (total - 1))) AS rate_top_5,
        avg(actual) FILTER (high >= 1 + ceil(0.999 * (total - 1))) AS rate_top_01
    FROM ranked
    GROUP BY deployment_id, model_name
)
SELECT * EXCLUDE (positives), row_number() OVER (PARTITION BY deployment_id ORDER BY brier, model_name)::INT
    AS model_rank
FROM metrics
