WITH changes AS (
    SELECT store_sku, units - lag(units) OVER (PARTITION BY store_sku ORDER BY week_start) AS x,
        row_number() OVER (PARTITION BY store_sku ORDER BY week_start DESC) - 1 AS back,
        count(*) OVER (PARTITION BY store_sku) - 1 AS n
    FROM (SELECT DISTINCT store_sku, week_start, units FROM store_demand WHERE isfinite(units))
), blocked AS (
    SELECT *, (2 ** floor(log2(greatest(n, 1))))::INT AS n_used, back // (1 << power) AS block
    FROM changes, range(2, 24) AS sizes(power)
    WHERE n >= 16 AND back < n_used AND 1 << power <= n_used
), walks AS (
    SELECT *, sum(d) OVER (PARTITION BY store_sku, power, block ORDER BY back DESC) AS walk
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY store_sku, power, block) AS d FROM blocked)
), blocks AS (
    SELECT store_sku, n_used, power, block, if(min(x) < max(x), (max(walk) - min(walk)) / stddev_pop(x), NULL) AS rs
    FROM walks
    GROUP BY ALL
)
SELECT store_sku, n_used, if(count(y) > 1, regr_slope(y, power), NULL) AS hurst
FROM (SELECT store_sku, n_used, power, log2(avg(rs)) AS y FROM blocks GROUP BY ALL)
GROUP BY ALL
