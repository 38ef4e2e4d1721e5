-- What request_log_export returns, with the user name in place of the alias, which depends on a secret.
SELECT DISTINCT request_id, deployment_id, ts, status_code, features.amount, features.tenure, features.channel,
    coalesce(list_sum([e.strength FOR e IN explanations IF e.feature = 'amount' AND isfinite(e.strength)]), 0),
    coalesce(list_sum([e.strength FOR e IN explanations IF e.feature = 'tenure' AND isfinite(e.strength)]), 0),
    coalesce(list_sum([e.strength FOR e IN explanations IF e.feature = 'channel' AND isfinite(e.strength)]), 0),
    username
FROM prediction_log
