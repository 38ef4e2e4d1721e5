WITH f AS (
    SELECT DISTINCT store_sku, week_start, run_name, prediction AS p FROM demand_forecasts WHERE isfinite(prediction)
)
SELECT if(grouping(d.store) = 1, 'total', 'store') AS grain, coalesce(d.store, 'All') AS store, count(*) AS n,
    sqrt(avg((a.p - units) ** 2)) AS rmse_first, sqrt(avg((b.p - units) ** 2)) AS rmse_retrained,
    100 * (rmse_retrained / nullif(rmse_first, 0) - 1) AS change_pct
FROM (SELECT DISTINCT * FROM store_demand WHERE isfinite(units)) d
JOIN (FROM f WHERE run_name = 'first model') a USING (store_sku, week_start)
JOIN (FROM f WHERE run_name = 'retrained model') b USING (store_sku, week_start)
GROUP BY ROLLUP (d.store)
HAVING n > 0
