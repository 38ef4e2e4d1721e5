WITH calendar AS (
    SELECT market_id, holiday_date, arg_min(holiday, week_start) AS name
    FROM marketing_weeks
    WHERE holiday IS NOT NULL AND holiday_date IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT market_id, week_start, name, (week_start - holiday_date)::INT AS days
    FROM (SELECT DISTINCT market_id, week_start FROM marketing_weeks)
    LEFT JOIN calendar USING (market_id)
)
SELECT market_id, week_start, first(days ORDER BY abs(days), days DESC) AS days_from_holiday,
    first(name ORDER BY abs(days), days DESC) AS holiday, min(days) FILTER (days >= 0) AS days_since,
    min(-days) FILTER (days <= 0) AS days_until
FROM pairs
GROUP BY ALL
