SELECT deployment_id, date_trunc('hour', ts) AS hour_start, count(*) FILTER (NOT late) AS n_on_time,
    count(*) FILTER (late) AS n_late, avg(score) FILTER (NOT late AND isfinite(score) AND score BETWEEN 0 AND 1)
        AS score_mean
FROM (SELECT DISTINCT *, received_at > ts + INTERVAL 1 HOUR AS late FROM prediction_log)
GROUP BY ALL
