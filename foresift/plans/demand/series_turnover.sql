SELECT store_sku, min(week_start) AS first_week, max(week_start) AS last_week, CASE
    WHEN store_sku NOT IN (SELECT store_sku FROM store_demand WHERE week_start > '2022-09-26') THEN 'ended'
    WHEN store_sku NOT IN (SELECT store_sku FROM store_demand WHERE week_start <= '2022-09-26') THEN 'cold'
    WHEN DATE '2022-09-26' - first_week < 70 THEN 'warm' END AS status
FROM store_demand
GROUP BY store_sku
HAVING last_week <= '2022-09-26' OR DATE '2022-09-26' - first_week < 70
