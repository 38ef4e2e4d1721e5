WITH counted AS (
    SELECT grade, feature, item, count(*) AS n
    FROM loan_profiles UNPIVOT (item FOR feature IN (emp_length, home_ownership, purpose))
    GROUP BY ALL
), lists AS (
    SELECT grade, feature, array_to_string(list(item ORDER BY n DESC, item)[1:3], ', ') AS items FROM counted
    GROUP BY ALL
)
SELECT grade, count(*) AS n_rows, avg(annual_inc) FILTER (isfinite(annual_inc)) AS annual_inc_mean,
    avg(loan_amnt) AS loan_amnt_mean, avg(int_rate) FILTER (isfinite(int_rate)) AS int_rate_mean,
    (SELECT string_agg(feature || ': ' || items, '; ' ORDER BY feature) FROM lists WHERE grade = p.grade)
        AS typical_values
FROM loan_profiles p
WHERE grade IS NOT NULL
GROUP BY grade
