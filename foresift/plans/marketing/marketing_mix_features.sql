WITH weeks AS (
    SELECT market_id, week_start, row_number() OVER (PARTITION BY market_id ORDER BY week_start) AS place,
        if(isfinite(revenue), revenue, NULL) AS r, if(isfinite(COLUMNS('_spend')), COLUMNS('_spend'), 0)
    FROM (SELECT DISTINCT * FROM marketing_weeks)
), pairs AS (
    SELECT b.* REPLACE (a.week_start AS week_start), a.place - b.place AS back, a.week_start - b.week_start AS days,
        if(back < 7, 0.8 ** ((back - 1) ** 2), 0) / (SELECT sum(0.8 ** ((l - 1) ** 2)) FROM range(7) AS lags(l)) AS w
    FROM weeks a
    JOIN weeks b ON a.market_id = b.market_id AND b.place <= a.place
), sums AS (
    SELECT market_id, week_start, max(r) FILTER (back = 1) AS revenue_lag_1, max(r) FILTER (back = 4) AS revenue_lag_4,
        max(r) FILTER (back = 12) AS revenue_lag_12,
        if(count(r) FILTER (days BETWEEN 7 AND 34) >= 4, avg(r) FILTER (days BETWEEN 7 AND 34), NULL) AS revenue_avg_4,
        if(count(r) FILTER (days BETWEEN 7 AND 90) >= 12, avg(r) FILTER (days BETWEEN 7 AND 90), NULL)
            AS revenue_avg_12,
        sum(w * tv_spend) AS tv_adstock, sum(w * ooh_spend) AS ooh_adstock, sum(w * print_spend) AS print_adstock,
        sum(w * search_spend) AS search_adstock, sum(w * social_spend) AS social_adstock
    FROM pairs
    GROUP BY ALL
)
SELECT market_id, week_start, COLUMNS('revenue_'), if(COLUMNS('_adstock') < 1, 0, COLUMNS('_adstock')) FROM sums
