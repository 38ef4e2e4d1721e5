WITH cells AS (
    SELECT 'loan_profiles' AS table_name, *
    FROM (
        SELECT row_number() OVER () AS line, COLUMNS('annual_inc|_amnt|installment|int_rate|fraud_case')::DOUBLE
        FROM loan_profiles
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (line))))
    UNION ALL
    SELECT 'policies', *
    FROM (
        SELECT policy_id AS line, COLUMNS(
            * EXCLUDE (policy_id, effective_date, end_date, driver_dob, vehicle_make, gender, distribution_channel)
        )::DOUBLE
        FROM policies
    ) UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS(* EXCLUDE (line))))
), pairs AS (
    SELECT table_name, a.name AS column_1, b.name AS column_2, isfinite(a.x) AND isfinite(b.x) AS usable,
        if(usable, a.x, NULL) AS x, if(usable, b.x, NULL) AS y
    FROM cells a
    JOIN cells b USING (table_name, line)
    WHERE a.name < b.name
)
SELECT table_name, column_1, column_2, count(x) AS n,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation,
    CASE WHEN abs(correlation) > 0.9 THEN 'Very Strong' WHEN abs(correlation) > 0.8 THEN 'Strong' END AS strength
FROM pairs
GROUP BY 1, 2, 3
