SELECT deployment_id, model_name, ts::DATE - back::INT AS window_start, count(*) AS n,
    avg(((score >= 0.5) = (actual = 1))::INT) AS accuracy, avg((score - actual) ** 2) AS brier,
    avg(score) AS score_mean, avg(actual) AS actual_mean
FROM (SELECT DISTINCT * FROM prediction_log), range(7) AS days(back)
WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND actual IN (0, 1)
GROUP BY ALL
