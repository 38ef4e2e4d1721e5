WITH requests AS (
    SELECT DISTINCT request_id, deployment_id, ts::DATE AS log_day, status_code, response_ms, cache_hit,
        if(isfinite(score) AND score BETWEEN 0 AND 1, score, NULL) AS s, actual
    FROM prediction_log
), duels AS (
    SELECT deployment_id, log_day, avg((sign(a.s - b.s) + 1) / 2) AS auc
    FROM (FROM requests WHERE actual = 1) a
    JOIN (FROM requests WHERE actual = 0) b USING (deployment_id, log_day)
    GROUP BY ALL
), days AS (
    SELECT deployment_id, log_day, count(*) AS n_requests, avg(if(status_code >= 500, 1, 0)) AS server_error_rate,
        avg(if(status_code BETWEEN 400 AND 499, 1, 0)) AS user_error_rate,
        avg(if(response_ms > 1000, 1, 0)) AS slow_rate,
        avg(if(cache_hit, 1, 0)) AS cache_hit_ratio, median(response_ms) AS response_median,
        quantile_cont(s, 0.1) AS score_p10, quantile_cont(s, 0.9) AS score_p90, max(auc) AS auc,
        2 * count(*) FILTER (s >= 0.5 AND actual = 1)
            / nullif(count(s) FILTER (actual = 1) + count(*) FILTER (s >= 0.5 AND actual IN (0, 1)), 0) AS f1
    FROM requests
    LEFT JOIN duels USING (deployment_id, log_day)
    GROUP BY ALL
)
SELECT *,
    if(slow_rate > 0.9 OR greatest(server_error_rate, user_error_rate) > 0.1 OR response_median > 9000
        OR cache_hit_ratio < 0.5, 1, 0) AS service_fail,
    if(0.6 * auc - min(auc) OVER soon > 1e-9 OR 0.6 * f1 - min(f1) OVER soon > 1e-9, 1, 0) AS significant_drop
FROM days
WINDOW soon AS (PARTITION BY deployment_id ORDER BY log_day ROWS BETWEEN 1 FOLLOWING AND 6 FOLLOWING)
