WITH used AS (
    SELECT *, (end_date - effective_date + 1) / 365 AS exposure, effective_date < '2023-01-01' AS earlier,
        least(greatest(if(isnan(incurred_claims), 0, coalesce(incurred_claims, 0)), 0), 15000) AS capped
    FROM policies
    WHERE isfinite(current_premium) AND current_premium > 0 AND exposure > 0
), rated AS (
    SELECT *, exposure * coalesce(
        sum(capped) FILTER (earlier) OVER make / sum(exposure) FILTER (earlier) OVER make,
        sum(capped) FILTER (earlier) OVER () / sum(exposure) FILTER (earlier) OVER ()) AS expected
    FROM used
    WINDOW make AS (PARTITION BY vehicle_make)
), priced AS (
    SELECT *, (expected + 150) / 0.7 * sum(capped) OVER () / nullif(sum(expected) OVER (), 0) AS premium
    FROM rated
    WHERE NOT earlier
), segments AS (
    SELECT *, unnest(['vehicle_make', 'distribution_channel', 'gender']) AS dimension,
        unnest([vehicle_make, distribution_channel, gender]) AS segment
    FROM priced
)
SELECT dimension, segment, sum(capped) AS loss, sum(current_premium * exposure) AS earned_premium,
    sum(premium) AS new_premium, loss / earned_premium AS loss_ratio_current,
    loss / nullif(new_premium, 0) AS loss_ratio_new, new_premium / earned_premium - 1 AS premium_change
FROM segments
WHERE segment IS NOT NULL
GROUP BY dimension, segment
