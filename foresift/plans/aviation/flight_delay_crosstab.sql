WITH f AS (
    SELECT DISTINCT * FROM flights WHERE origin_airport IS NOT NULL AND carrier_code IS NOT NULL
), folded AS (
    SELECT *, if(origin_airport IN (SELECT origin_airport FROM f GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10),
        origin_airport, 'OTHER') AS origin_group
    FROM f
), cells AS (
    SELECT ['cell', 'origin', 'carrier', 'total'][grouping(origin_group, carrier_code) + 1] AS grain,
        coalesce(origin_group, 'All') AS origin, coalesce(carrier_code, 'All') AS carrier, count(*) AS n_flights,
        count(*) FILTER (delay_30) AS n_delayed, avg(delay_30::INT) AS delayed_rate, avg(delay_minutes) AS avg_delay
    FROM folded
    GROUP BY CUBE (origin_group, carrier_code)
)
SELECT *, 100 * n_flights / sum(n_flights) OVER (PARTITION BY grain, origin) AS origin_pct FROM cells
