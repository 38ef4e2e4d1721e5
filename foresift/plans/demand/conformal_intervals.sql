WITH f AS (
    SELECT DISTINCT store_sku, week_start, run_name, prediction AS p,
        if(q05 > q95, q95 + 0.05 * (q05 - q95), q05) AS lo, if(q05 > q95, q95 + 0.95 * (q05 - q95), q95) AS hi
    FROM demand_forecasts
    WHERE isfinite(prediction) AND isfinite(q05) AND isfinite(q95)
), margins AS (
    SELECT quantile_cont(abs(y - p), 0.9) AS a, quantile_cont(y - p, 0.05) AS below,
        quantile_cont(y - p, 0.95) AS above,
        quantile_cont(greatest(lo - y, y - hi), 0.9) AS c
    FROM f
    JOIN (SELECT DISTINCT store_sku, week_start, units AS y FROM store_demand) USING (store_sku, week_start)
    WHERE run_name = 'backtest' AND isfinite(y)
)
SELECT store_sku, week_start, unnest(['absolute', 'signed', 'quantile']) AS method,
    unnest([p - a, p + below, if(lo - c > p, p, lo - c)]) AS lower_bound,
    unnest([p + a, p + above, if(hi + c < p, p, hi + c)]) AS upper_bound
FROM f, margins
WHERE run_name = 'first model'
