SELECT deployment_id, model_name, username, request_id, ts, score, (score > 0.45)::INT AS flagged
FROM prediction_log
WHERE username IS NOT NULL AND isfinite(score) AND score BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY deployment_id, model_name, username ORDER BY ts DESC, request_id DESC) = 1
