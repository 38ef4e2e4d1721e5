WITH d AS (
    SELECT DISTINCT store_sku, week_start, units FROM store_demand WHERE isfinite(units)
), cells AS (
    SELECT run_name, sign(d.units - base.units) AS a, sign(prediction - base.units) AS p, count(*) AS k
    FROM (SELECT DISTINCT * FROM demand_forecasts WHERE isfinite(prediction)) f
    JOIN d USING (store_sku, week_start)
    JOIN d base ON base.store_sku = f.store_sku AND base.week_start = forecast_point
    GROUP BY ALL
), ranked AS (
    SELECT run_name, sum(x.k * y.k * sign(y.p - x.p)) / sum(x.k * y.k) AS somers_d
    FROM cells x
    JOIN cells y USING (run_name)
    WHERE x.a < y.a
    GROUP BY ALL
)
SELECT run_name, sum(k)::BIGINT AS n, sum(if(a = p, k, 0)) / n AS accuracy,
    sum(if(a * p = 1, k, 0)) / sum(k) FILTER (a * p <> 0) AS hit_ratio, somers_d, (somers_d + 1) / 2 AS generalized_auc
FROM cells
LEFT JOIN ranked USING (run_name)
GROUP BY run_name, somers_d
