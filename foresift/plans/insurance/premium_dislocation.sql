WITH used AS (
    SELECT *, (end_date - effective_date + 1) / 365 AS exposure,
        least(greatest(if(isnan(incurred_claims), 0, coalesce(incurred_claims, 0)), 0), 15000) AS loss
    FROM policies
    WHERE isfinite(current_premium) AND current_premium > 0 AND exposure > 0
), rated AS (
    SELECT exposure * (sum(loss) OVER make / sum(exposure) OVER make) AS expected, current_premium * exposure AS earned
    FROM used
    WINDOW make AS (PARTITION BY vehicle_make)
), binned AS (
    SELECT *, least(floor((expected + 150) / 0.7 / earned * 5) + 1, 10) AS change,
        greatest(1, ceil(10 * (rank() OVER (ORDER BY expected) - 1) / greatest(count(*) OVER () - 1, 1))) AS decile
    FROM rated
)
SELECT chart, bin::INT AS bin, count(*) AS n_policies, sum(expected) AS expected_sum, sum(earned) AS earned_sum,
    avg(expected / earned) AS mean_ratio
FROM (UNPIVOT binned ON change, decile INTO NAME chart VALUE bin)
GROUP BY ALL
