SELECT store_sku, week_start, run_name, forecast_point, prediction
FROM demand_forecasts
JOIN (VALUES ('first model', 1), ('warm_cold', 2), ('retrained model', 3)) AS batches(run_name, turn) USING (run_name)
QUALIFY row_number() OVER (PARTITION BY store_sku, week_start ORDER BY turn DESC) = 1
