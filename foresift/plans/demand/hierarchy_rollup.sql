SELECT depth::INT AS depth, array_to_string(['total', store_region, store, sku][1:depth + 1], '/') AS node_id,
    week_start,
    count(*) AS n_rows, coalesce(sum(units) FILTER (isfinite(units)), 0) AS units
FROM (SELECT DISTINCT * FROM store_demand), range(4) AS levels(depth)
GROUP BY ALL
