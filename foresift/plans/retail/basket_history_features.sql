WITH seen AS (
    SELECT o.o_orderkey, past.o_orderkey AS past_order, l_orderkey, l_partkey,
        if(isfinite(l_extendedprice), l_extendedprice, NULL) AS price,
        l_shipdate::DATE - past.o_orderdate::DATE AS ship_days
    FROM orders o
    LEFT JOIN orders past ON o.o_custkey = past.o_custkey
        AND past.o_orderdate >= date_trunc('minute', o.o_orderdate) - INTERVAL 31 DAY
        AND past.o_orderdate < date_trunc('minute', o.o_orderdate) - INTERVAL 1 DAY
    LEFT JOIN lineitem ON l_orderkey = past.o_orderkey
), centred AS (
    SELECT *, price - avg(price) OVER (PARTITION BY o_orderkey) AS d,
        count(l_partkey) OVER (PARTITION BY o_orderkey, l_partkey) AS times
    FROM seen
)
SELECT o_orderkey, count(DISTINCT past_order) AS n_orders, count(l_orderkey) AS n_lines,
    count(DISTINCT l_partkey) AS n_products, first(l_partkey ORDER BY times DESC, l_partkey) AS top_product,
    avg(price) AS price_avg,
    if(count(DISTINCT price) > 2, avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS price_skewness,
    if(count(DISTINCT price) > 2, avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS price_kurtosis,
    avg(ship_days) AS ship_days_avg
FROM centred
GROUP BY ALL
