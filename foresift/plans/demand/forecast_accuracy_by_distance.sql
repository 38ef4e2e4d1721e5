WITH d AS (
    SELECT DISTINCT store_sku, week_start, units AS y FROM store_demand WHERE isfinite(units)
), classes AS (
    SELECT store_sku,
        greatest(1, ceil(5 * (rank() OVER (ORDER BY median(y)) - 1) / greatest(count(*) OVER () - 1, 1)))::INT
            AS size_class
    FROM d
    GROUP BY store_sku
)
SELECT run_name, ceil((week_start - forecast_point) / 7)::INT AS weeks_ahead, size_class, count(*) AS n,
    sqrt(avg((prediction - y) ** 2)) AS rmse, avg(abs(prediction - y)) AS mae,
    100 * avg(2 * abs(prediction - y) / nullif(abs(prediction) + abs(y), 0)) AS smape
FROM (SELECT DISTINCT * FROM demand_forecasts WHERE isfinite(prediction))
JOIN d USING (store_sku, week_start)
JOIN classes USING (store_sku)
GROUP BY ALL
