WITH texts AS (
    SELECT column_name, s, regexp_matches(s, '[\p{Lu}\p{Lt}]') AS up, regexp_matches(s, '\p{Ll}') AS low,
        up AND regexp_full_match(s, '([\p{Lu}\p{Lt}]\p{Ll}*)?([^\p{Lu}\p{Lt}\p{Ll}]+([\p{Lu}\p{Lt}]\p{Ll}*)?)*')
            AS title
    FROM (
        SELECT * EXCLUDE (customer_id, annual_inc, funded_amnt, installment, int_rate, loan_amnt, fraud_case)
        FROM loan_profiles
    ) UNPIVOT (s FOR column_name IN (COLUMNS(*)))
), shapes AS (
    FROM (
        SELECT column_name, low AND NOT up AS lowercase, up AND NOT low AS uppercase, title AS titlecase,
            NOT (lowercase OR uppercase OR title) AS mixed_case, regexp_matches(s, '\d') AS digits,
            regexp_matches(s, '^\d{1,4}[-/.]\d{1,2}[-/.]\d{1,4}') AS date_like,
            regexp_full_match(s, '[\w.-]+@[\w.-]+\.\w+') AS email,
            regexp_full_match(s, '\+?[\d\-()\s\v.]+') AS phone, regexp_full_match(s, '\d{5}(-\d{4})?') AS postal_code,
            regexp_full_match(s, 'https?://[^\s\v]+') AS url
        FROM texts
    ) UNPIVOT (hit FOR shape IN (COLUMNS(* EXCLUDE (column_name))))
)
SELECT column_name, shape, count(*) FILTER (hit) AS n_matching, count(*) AS n_values
FROM shapes
GROUP BY 1, 2
HAVING n_matching > 0
QUALIFY if(shape LIKE '%case', count(*) FILTER (shape LIKE '%case') OVER (PARTITION BY column_name) > 1,
    shape = 'digits' OR n_matching < n_values)
