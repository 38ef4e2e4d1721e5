WITH f AS (
    SELECT DISTINCT store_sku, week_start, run_name, sku_category, if(isnan(prediction), NULL, prediction) AS p
    FROM demand_forecasts
), means AS (
    SELECT sku_category, week_start, avg(p) AS p FROM f WHERE run_name = 'ongoing' GROUP BY ALL
)
SELECT d.store_sku, d.week_start, series_type, if(isnan(units), NULL, units) AS units,
    if(own.p IS NULL AND series_type <> 'ongoing', means.p, own.p) AS pred_ongoing, a.p AS pred_warm_cold,
    b.p AS pred_warm_cold_inp, if(series_type = 'ongoing', own.p, a.p) AS pred_combined
FROM (SELECT DISTINCT * FROM store_demand) d
JOIN (FROM f WHERE run_name = 'warm_cold') a USING (store_sku, week_start)
JOIN (FROM f WHERE run_name = 'warm_cold_inp') b USING (store_sku, week_start)
LEFT JOIN (FROM f WHERE run_name = 'ongoing') own USING (store_sku, week_start)
LEFT JOIN means ON means.sku_category = d.sku_category AND means.week_start = d.week_start
