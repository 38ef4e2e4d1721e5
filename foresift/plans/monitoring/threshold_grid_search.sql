WITH grid AS (
    SELECT deployment_id, model_name, k / 100 AS threshold,
        count(*) FILTER (score >= k / 100 AND actual = 1) AS tp,
        count(*) FILTER (score >= k / 100 AND actual = 0) AS fp,
        count(*) FILTER (score < k / 100 AND actual = 0) AS tn, count(*) FILTER (score < k / 100 AND actual = 1) AS fn,
        coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
        if(fn = 0 AND tp > 0, coalesce(tn / nullif(tn + fp, 0), 0), 0) AS tnr
    FROM (SELECT DISTINCT request_id, deployment_id, model_name, score, actual FROM prediction_log), range(100) steps(k)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND actual IN (0, 1)
    GROUP BY deployment_id, model_name, k
)
SELECT deployment_id, model_name, max(f1) AS best_f1, first(threshold ORDER BY f1 DESC, threshold) AS f1_threshold,
    max(tnr) AS best_tnr, first(threshold ORDER BY tnr DESC, threshold) AS recall_threshold, 1 - best_tnr AS cost
FROM grid
GROUP BY 1, 2
