WITH judged AS (
    SELECT DISTINCT request_id, deployment_id, model_name, score, actual
    FROM prediction_log
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND actual IN (0, 1)
)
SELECT deployment_id, model_name, threshold,
    count(*) FILTER (score >= threshold AND actual = 1) AS tp,
    count(*) FILTER (score >= threshold AND actual = 0) AS fp,
    count(*) FILTER (score < threshold AND actual = 0) AS tn, count(*) FILTER (score < threshold AND actual = 1) AS fn,
    tp / nullif(tp + fn, 0) AS recall, fp / nullif(fp + tn, 0) AS false_positive_rate, tp / (tp + fp) AS precision
FROM (SELECT DISTINCT deployment_id, model_name, score AS threshold FROM judged)
JOIN judged USING (deployment_id, model_name)
GROUP BY 1, 2, 3
