SELECT forecast_point, store_sku, week_start, store_sku || '_' || week_start AS association_id,
    if(week_start <= forecast_point, units, NULL) AS units,
    if(week_start <= forecast_point, transactions_sum, NULL) AS transactions_sum,
    if(week_start <= forecast_point, price_mean, NULL) AS price_mean, promo_max, sku_category
FROM (SELECT DISTINCT * FROM store_demand)
JOIN (SELECT DATE '2022-05-09' + 28 * step::INT AS forecast_point FROM range(6) AS steps(step))
    ON week_start BETWEEN forecast_point - 70 AND forecast_point + 28
