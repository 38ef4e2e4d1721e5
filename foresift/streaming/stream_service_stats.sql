SELECT deployment_id, ts::DATE AS log_day, count(*) AS n_requests,
    count(*) FILTER (status_code BETWEEN 400 AND 499) AS n_user_errors,
    count(*) FILTER (status_code >= 500) AS n_server_errors, count(*) FILTER (cache_hit) AS n_cache_hits,
    avg(response_ms) AS response_mean, max(response_ms) AS response_max,
    avg(score) FILTER (isfinite(score) AND score BETWEEN 0 AND 1) AS score_mean
FROM (SELECT DISTINCT * FROM prediction_log)
GROUP BY ALL
