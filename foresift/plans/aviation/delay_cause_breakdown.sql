WITH late AS (
    SELECT DISTINCT flight_id, carrier_code, delay_minutes,
        [greatest(m, 0) FOR m IN [delay_carrier, delay_weather, delay_airspace, delay_security, delay_aircraft]] AS m,
        ['carrier', 'weather', 'airspace', 'security', 'aircraft'] AS names,
        coalesce(delay_minutes / nullif(list_sum(m), 0), 0) AS factor
    FROM flights
    WHERE delay_30 AND delay_minutes > 0
)
SELECT flight_id, carrier_code, delay_minutes,
    delay_minutes / max(delay_minutes) OVER (PARTITION BY carrier_code) AS share_of_worst,
    array_to_string([c.name FOR c IN list_sort([{r: -m[i], name: names[i]} FOR i IN range(1, 6) IF m[i] > 0])][1:3],
        ',')
        AS main_causes,
    m[1] * factor AS carrier_minutes, m[2] * factor AS weather_minutes, m[3] * factor AS airspace_minutes,
    m[4] * factor AS security_minutes, m[5] * factor AS aircraft_minutes
FROM late
