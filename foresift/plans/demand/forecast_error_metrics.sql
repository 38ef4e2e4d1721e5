WITH pairs AS (
    SELECT DISTINCT store_sku, week_start, run_name, series_type AS kind, prediction AS p, units AS y
    FROM demand_forecasts
    JOIN store_demand USING (store_sku, week_start)
    WHERE isfinite(prediction) AND isfinite(units)
)
SELECT run_name, grouping(kind) = 1 AS is_total, coalesce(kind, 'All') AS series_type, count(*) AS n,
    avg((p - y) ** 2) AS mse, sqrt(mse) AS rmse, avg(abs(p - y)) AS mae,
    100 * avg(2 * abs(p - y) / nullif(abs(p) + abs(y), 0)) AS smape,
    if(min(y) = max(y), NULL, 1 - mse / var_pop(y)) AS r2,
    avg(abs(p - y) * CASE WHEN y < 0 AND p > y THEN 2 WHEN y > 0 AND p < y THEN 3 ELSE 1 END) AS asymmetric_loss
FROM pairs
GROUP BY run_name, ROLLUP (kind)
