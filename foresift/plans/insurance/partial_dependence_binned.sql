WITH levels AS (
    SELECT no_claim_bonus AS bonus_level FROM policies WHERE no_claim_bonus IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, bonus_level LIMIT 10
), raw_edges AS (
    SELECT 'width' AS binning, [low + (high - low) * k / 3 FOR k IN range(4)] AS edges
    FROM (SELECT min(customer_tenure) AS low, max(customer_tenure) AS high FROM policies)
    UNION ALL
    SELECT 'quantile', quantile_cont(customer_tenure, [0, 1 / 3, 2 / 3, 1]) FROM policies
), edges AS (
    SELECT binning, list_sort(list_distinct([round(edge, 9) FOR edge IN edges])) AS edges FROM raw_edges
), scored AS (
    SELECT binning, edges, bonus_level,
        greatest(len([edge FOR edge IN edges IF edge < customer_tenure]), 1)::INT AS bin_index,
        1 / (1 + exp(1 + 0.02 * bonus_level - 0.3 * if(isfinite(engine_capacity), engine_capacity, 0)
            + 0.05 * customer_tenure)) AS score
    FROM policies, levels, edges
    WHERE customer_tenure IS NOT NULL
), summary AS (
    SELECT binning, bin_index, bonus_level, edges[bin_index] AS bin_lower,
        coalesce(edges[bin_index + 1], edges[bin_index]) AS bin_upper,
        count(*) AS n, avg(score) AS score_mean, stddev_samp(score) AS score_std
    FROM scored
    GROUP BY ALL
)
SELECT *, score_mean - first(score_mean) OVER (PARTITION BY binning, bin_index ORDER BY bonus_level) AS centered
FROM summary
