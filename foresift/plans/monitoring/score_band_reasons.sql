WITH reasons AS (
    SELECT deployment_id, e.feature, e.strength
    FROM (SELECT request_id, deployment_id, unnest(explanations) AS e FROM prediction_log WHERE isfinite(score)
        AND score BETWEEN 0.5 AND 1)
    WHERE e.feature IS NOT NULL AND isfinite(e.strength)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY abs(e.strength) DESC, e.feature, e.strength DESC) = 1
)
SELECT deployment_id, feature, count(*) AS n_requests,
    count(*) / sum(count(*)) OVER (PARTITION BY deployment_id) AS share, avg(strength) AS mean_strength
FROM reasons
GROUP BY 1, 2
