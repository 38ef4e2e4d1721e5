WITH f AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(flight_date, '\d\d/\d\d/\d{4}')
            THEN try_strptime(flight_date, '%m/%d/%Y')::DATE END AS flight_day
    FROM flights
), keyed AS (
    SELECT flight_id, flight_day, delay_minutes, delay_30::INT AS delayed,
        unnest(['carrier', 'carrier', 'origin', 'origin', 'dest', 'dest', 'hub']) AS panel,
        unnest([3, 10, 3, 10, 3, 10, 14]) AS days,
        unnest([carrier_code, carrier_code, origin_airport, origin_airport, destination_airport, destination_airport,
            origin_airport || chr(1) || carrier_code]) AS member
    FROM f
), history AS (
    SELECT own.flight_id, own.flight_day, own.panel || own.days AS name,
        {n: count(past.flight_id), avg: avg(past.delay_minutes), max: max(past.delay_minutes), rate: avg(past.delayed)}
            AS s
    FROM keyed own
    LEFT JOIN keyed past ON own.panel = past.panel AND own.days = past.days AND own.member = past.member
        AND past.flight_day >= own.flight_day - own.days AND past.flight_day < own.flight_day - 1
    GROUP BY ALL
), wide AS (
    SELECT flight_id, flight_day, map(list(name), list(s)) AS m, m['carrier3'] AS c3, m['carrier10'] AS c10,
        m['origin3'] AS o3, m['origin10'] AS o10, m['dest3'] AS d3, m['dest10'] AS d10, m['hub14'] AS h
    FROM history
    GROUP BY flight_id, flight_day
)
SELECT flight_id, flight_day,
    c3.n AS carrier_n_3d, c3.avg AS carrier_avg_3d, c3.max AS carrier_max_3d, c3.rate AS carrier_rate_3d,
    c10.n AS carrier_n_10d, c10.avg AS carrier_avg_10d, c10.max AS carrier_max_10d, c10.rate AS carrier_rate_10d,
    o3.n AS origin_n_3d, o3.avg AS origin_avg_3d, o3.max AS origin_max_3d, o3.rate AS origin_rate_3d,
    o10.n AS origin_n_10d, o10.avg AS origin_avg_10d, o10.max AS origin_max_10d, o10.rate AS origin_rate_10d,
    d3.n AS dest_n_3d, d3.avg AS dest_avg_3d, d3.max AS dest_max_3d, d3.rate AS dest_rate_3d,
    d10.n AS dest_n_10d, d10.avg AS dest_avg_10d, d10.max AS dest_max_10d, d10.rate AS dest_rate_10d,
    h.n AS hub_n_14d, h.avg AS hub_avg_14d, h.max AS hub_max_14d, h.rate AS hub_rate_14d
FROM wide
