WITH signal AS (
    SELECT week_start AS signal_date, avg(competitor_sales) AS signal_value
    FROM (SELECT DISTINCT * FROM marketing_weeks WHERE isfinite(competitor_sales))
    GROUP BY ALL
), weeks AS (
    SELECT DISTINCT store_sku, week_start, units, false AS is_future FROM store_demand
    UNION ALL
    SELECT store_sku, max(week_start) + unnest([7, 14, 21, 28]), NULL, true FROM store_demand GROUP BY store_sku
)
SELECT *
FROM weeks
LEFT JOIN signal ON signal_date BETWEEN week_start - 28 AND week_start
QUALIFY row_number() OVER (PARTITION BY store_sku, week_start ORDER BY signal_date DESC) = 1
