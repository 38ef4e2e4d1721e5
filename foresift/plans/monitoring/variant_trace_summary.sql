WITH requests AS (
    SELECT DISTINCT request_id, deployment_id, model_name, response_ms,
        if(isfinite(score) AND score BETWEEN 0 AND 1 AND actual IN (0, 1), (score >= 0.5) = (actual = 1), NULL) AS is_right
    FROM prediction_log
)
SELECT deployment_id, model_name, count(*) AS n_requests, count(is_right) AS n_judged,
    avg(is_right::INT) AS correctness, avg(response_ms) AS latency_mean
FROM requests
GROUP BY ALL
