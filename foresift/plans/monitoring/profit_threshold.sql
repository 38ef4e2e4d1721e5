WITH judged AS (
    SELECT DISTINCT request_id, deployment_id, model_name, score, actual, ts >= '2024-04-01' AS held_out
    FROM prediction_log
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND actual IN (0, 1)
), paid AS (
    SELECT *, if(score >= threshold, -50, -200 * actual) AS payoff
    FROM (SELECT DISTINCT deployment_id, model_name, score AS threshold FROM judged WHERE NOT held_out)
    JOIN judged USING (deployment_id, model_name)
)
SELECT deployment_id, model_name, threshold, sum(if(held_out, 0, payoff))::BIGINT AS validation_profit,
    sum(if(held_out, payoff, 0))::BIGINT AS holdout_profit, count(*) FILTER (held_out) AS n_holdout
FROM paid
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (PARTITION BY deployment_id, model_name ORDER BY validation_profit DESC, threshold DESC) = 1
