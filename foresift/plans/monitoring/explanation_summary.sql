SELECT deployment_id, model_name, e.feature, count(*) AS n, avg(e.strength) AS mean_strength,
    avg(abs(e.strength)) AS mean_size,
    sum(abs(e.strength)) / nullif(sum(sum(abs(e.strength))) OVER (PARTITION BY deployment_id, model_name), 0) AS share
FROM (SELECT *, unnest(explanations) AS e FROM (SELECT DISTINCT * FROM prediction_log))
WHERE e.feature IS NOT NULL AND isfinite(e.strength)
GROUP BY 1, 2, 3
