WITH frequent AS (
    SELECT l_partkey FROM lineitem WHERE l_partkey IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 500
)
SELECT o_orderkey, o_custkey, o_orderdate::DATE AS order_day,
    '[' || coalesce(string_agg(l_partkey, ',' ORDER BY l_partkey), '') || ']' AS products,
    count(l_partkey) AS n_products
FROM orders
LEFT JOIN (lineitem JOIN frequent USING (l_partkey)) ON l_orderkey = o_orderkey
GROUP BY ALL
