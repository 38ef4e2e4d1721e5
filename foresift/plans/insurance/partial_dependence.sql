WITH levels AS (
    SELECT no_claim_bonus AS bonus_level FROM policies WHERE no_claim_bonus IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
), makes AS (
    SELECT vehicle_make FROM policies WHERE vehicle_make IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 2
), scored AS (
    SELECT bonus_level, if(vehicle_make IN (FROM makes), vehicle_make, 'OTHER') AS make,
        if(isfinite(current_premium) AND current_premium > 0, current_premium, NULL) AS w,
        1 / (1 + exp(1 + 0.02 * bonus_level - 0.3 * if(isfinite(engine_capacity), engine_capacity, 0)
            + 0.05 * coalesce(customer_tenure, 0))) AS score
    FROM policies, levels
), summary AS (
    SELECT grouping(make) = 0 AS two_way, coalesce(make, 'All') AS make_group, bonus_level, count(*) AS n,
        avg(score) AS score_mean, stddev_samp(score) AS score_std, sum(score * w) / sum(w) AS weighted_mean
    FROM scored
    GROUP BY bonus_level, ROLLUP (make)
)
SELECT *, score_mean - first(score_mean) OVER (PARTITION BY two_way, make_group ORDER BY bonus_level) AS centered
FROM summary
