WITH samples AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS x FROM embeddings
    WHERE len(embedding) >= 2 AND len([v FOR v IN embedding IF isfinite(v)]) = len(embedding)
), centred AS (
    SELECT *, x - avg(x) OVER (PARTITION BY vec_id) AS d, count(*) OVER (PARTITION BY vec_id, x) AS times FROM samples
)
SELECT vec_id, count(*)::INT AS n, avg(x) AS mean, min(x) AS min_value, max(x) AS max_value,
    max_value - min_value AS value_range, stddev_samp(x) AS std, std / sqrt(n) AS std_err,
    mean - 1.959964 * std_err AS ci_lower, mean + 1.959964 * std_err AS ci_upper, median(x) AS median,
    quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr, avg(abs(d)) AS mad, std / nullif(mean, 0) AS coef_var,
    if(value_range > 0, avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skewness,
    if(value_range > 0, avg(d ** 4) / avg(d ** 2) ** 2, NULL) AS kurtosis,
    n / 6 * (skewness ** 2 + (kurtosis - 3) ** 2 / 4) AS jarque_bera,
    first(x ORDER BY times DESC, x) AS mode_value, max(times) / n AS mode_share
FROM centred
GROUP BY vec_id
