WITH numbers AS (
    SELECT column_name, if(isfinite(v), v, NULL) AS x
    FROM (
        SELECT COLUMNS(
            * EXCLUDE (policy_id, effective_date, end_date, driver_dob, vehicle_make, gender, distribution_channel)
        )::DOUBLE
        FROM policies
    ) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), described AS (
    SELECT column_name, count(x) AS n, count(*) - n AS n_missing, count(DISTINCT x) AS n_distinct, avg(x) AS mean,
        stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q1, median(x) AS median,
        quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
        if(n > 3 AND n_distinct > 1, skewness(centred), NULL) AS skewness,
        if(n > 3 AND n_distinct > 1, kurtosis(centred), NULL) AS kurtosis
    FROM (SELECT *, x - avg(x) OVER (PARTITION BY column_name) AS centred FROM numbers)
    GROUP BY column_name
)
SELECT *, concat_ws(',', if(abs(skewness) > 1, 'skewed', NULL), if(abs(kurtosis) > 2, 'tails', NULL),
    if(abs(mean - median) / nullif(std, 0) > 0.5, 'gap', NULL), if(std / nullif(mean, 0) > 1, 'variance', NULL))
        AS issues
FROM described
