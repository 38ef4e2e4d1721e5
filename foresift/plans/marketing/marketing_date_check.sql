WITH dates AS (
    SELECT market_id, week_start AS day, day - lag(day) OVER (PARTITION BY market_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT market_id, week_start FROM marketing_weeks)
), markets AS (
    SELECT market_id, first(gap ORDER BY times DESC, gap)::INT AS step_days, min(day) AS opens, max(day) AS closes
    FROM (SELECT *, count(gap) OVER (PARTITION BY market_id, gap) AS times FROM dates)
    GROUP BY market_id
    HAVING count(*) > 1
), calendar AS (
    SELECT market_id, step_days, day, CASE
        WHEN step_days BETWEEN 28 AND 31 THEN if(day(opens) = 1, day(day) = 1, day(day + 1) = 1)
        WHEN step_days BETWEEN 90 AND 92
            THEN if(day(opens) = 1, day = date_trunc('quarter', day), day + 1 = date_trunc('quarter', day + 1))
        WHEN step_days IN (365, 366) THEN dayofyear(day) = 1
        ELSE (day - opens) % step_days = 0 END AS expected
    FROM (SELECT *, unnest(generate_series(opens, closes, INTERVAL 1 DAY))::DATE AS day FROM markets)
)
SELECT c.market_id, c.day AS problem_date, if(expected, 'missing', 'extra') AS problem, step_days
FROM calendar c
LEFT JOIN dates d ON c.market_id = d.market_id AND c.day = d.day
WHERE expected = (d.day IS NULL)
