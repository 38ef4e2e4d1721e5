WITH weeks AS (
    SELECT d.*, prediction, week_start = min(week_start) OVER (PARTITION BY store_sku) AS is_new
    FROM (SELECT DISTINCT * FROM store_demand) d
    LEFT JOIN (SELECT DISTINCT * FROM demand_forecasts WHERE run_name = 'first model') USING (store_sku, week_start)
), levels AS (
    SELECT *, unnest(['total', 'category', 'series']) AS grain, unnest(['All', sku_category, store_sku]) AS member
    FROM weeks
), sums AS (
    SELECT grain, member, week_start, count(*) AS n_series, count(*) FILTER (is_new) AS n_new,
        sum(units) FILTER (isfinite(units)) AS actual, sum(prediction) FILTER (isfinite(prediction)) AS predicted
    FROM levels
    WHERE member IS NOT NULL
    GROUP BY ALL
)
SELECT * REPLACE (if(abs(actual) > 1e-9, actual, NULL) AS actual,
    if(abs(predicted) > 1e-9, predicted, NULL) AS predicted)
FROM sums
