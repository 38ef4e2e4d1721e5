WITH marked AS (
    SELECT *, if(ts > lag(ts) OVER (PARTITION BY deployment_id, username ORDER BY ts) + INTERVAL 30 MINUTE, 1, 0)
        AS opens
    FROM (SELECT DISTINCT request_id, deployment_id, username, ts FROM prediction_log WHERE username IS NOT NULL)
)
SELECT deployment_id, username, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_requests,
    (session_end > session_start + INTERVAL 20 MINUTE)::INT AS long_session
FROM (SELECT *, sum(opens) OVER (PARTITION BY deployment_id, username ORDER BY ts) AS session FROM marked)
GROUP BY deployment_id, username, session
