WITH weeks AS (
    SELECT store_sku, week_start, if(isnan(units), NULL, units) AS u, count(*) AS copies,
        week_start - lag(week_start) OVER (PARTITION BY store_sku ORDER BY week_start) AS gap
    FROM store_demand
    GROUP BY 1, 2, 3
), usual AS (
    SELECT store_sku, first(gap ORDER BY n DESC, gap) AS gap_mode
    FROM (SELECT store_sku, gap, count(gap) AS n FROM weeks GROUP BY ALL)
    GROUP BY ALL
)
SELECT store_sku, count(*) AS n_rows, sum(copies - 1)::BIGINT AS n_repeats, min(week_start) AS first_week,
    max(week_start) AS last_week, avg(u) AS units_mean, count(DISTINCT u) AS n_unique, count(*) - count(u) AS n_missing,
    count(*) FILTER (u = 0) AS n_zeros, count(*) FILTER (u < 0) AS n_negatives, max(gap)::INT AS gap_max,
    gap_mode::INT AS gap_mode, count(*) FILTER (gap <> usual.gap_mode) AS n_uncommon_gaps,
    ((last_week - first_week) // 7 + 1)::INT AS duration, n_rows / duration AS rows_to_duration,
    n_missing / n_rows AS missing_rate, n_zeros / n_rows AS zeros_rate,
    first_week > (SELECT min(week_start) FROM weeks) AS starts_late,
    last_week < (SELECT max(week_start) FROM weeks) AS ends_early
FROM weeks
JOIN usual USING (store_sku)
GROUP BY store_sku, usual.gap_mode
