WITH texts AS (
    FROM (
        SELECT * EXCLUDE (customer_id, annual_inc, funded_amnt, installment, int_rate, loan_amnt, fraud_case)
        FROM loan_profiles
    ) UNPIVOT INCLUDE NULLS (s FOR column_name IN (COLUMNS(*)))
), numbers AS (
    SELECT column_name, if(isnan(v), NULL, v) AS x
    FROM (SELECT COLUMNS('annual_inc|_amnt|installment|int_rate|fraud_case')::DOUBLE FROM loan_profiles)
    UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
), scores AS (
    SELECT column_name, abs(x - avg(x) OVER col) / stddev_samp(x) OVER col AS z
    FROM numbers
    WHERE x IS NOT NULL
    WINDOW col AS (PARTITION BY column_name)
    QUALIFY count(DISTINCT x) OVER col > 2
), verdicts(check_name, column_name, hit) AS (
    SELECT 'missing', column_name, s IS NULL FROM texts
    UNION ALL SELECT 'missing', column_name, x IS NULL FROM numbers
    UNION ALL SELECT 'leading_space', column_name, s LIKE ' %' FROM texts
    UNION ALL SELECT 'trailing_space', column_name, s LIKE '% ' FROM texts
    UNION ALL SELECT 'double_space', column_name, s LIKE '%  %' FROM texts
    UNION ALL SELECT 'special_character', column_name, translate(s, ';''"`*/\#&$%^~|><', '') <> s FROM texts
    UNION ALL SELECT 'outlier', column_name, z > 3 FROM scores
    UNION ALL SELECT 'inlier', column_name, z < 0.1 FROM scores
    UNION ALL SELECT 'duplicate', '*', row_number() OVER (PARTITION BY p) > 1 FROM loan_profiles p
)
SELECT check_name, column_name, count(*) FILTER (hit) AS n_rows, 100 * n_rows / count(hit) AS pct,
    if(check_name = 'missing', if(pct > 25, 'High', if(pct > 5, 'Moderate', 'Low')), NULL) AS severity
FROM verdicts
GROUP BY 1, 2
HAVING n_rows > 0 AND (check_name <> 'inlier' OR (pct > 20 AND count(hit) >= 10))
