WITH f AS (
    SELECT DISTINCT store_sku, week_start, run_name, if(isnan(prediction), NULL, prediction) AS p FROM demand_forecasts
)
SELECT store_sku, week_start, 1 AS is_pred_period, NULL::DOUBLE AS units, a.p AS promo_off, b.p AS promo_on,
    b.p - a.p AS promo_gain
FROM (FROM f WHERE run_name = 'promo_off') a
LEFT JOIN (FROM f WHERE run_name = 'promo_on') b USING (store_sku, week_start)
UNION ALL
SELECT DISTINCT store_sku, week_start, 0, if(isnan(units), NULL, units), NULL, NULL, NULL
FROM store_demand
WHERE week_start < (SELECT min(week_start) FROM f WHERE run_name = 'promo_off')
