WITH cells AS (
    FROM (
        SELECT row_number() OVER () AS line, addr_state, emp_length, grade, home_ownership, loan_term, purpose,
            sub_grade,
            fraud_case::VARCHAR AS fraud_case
        FROM loan_profiles
    ) UNPIVOT INCLUDE NULLS (item FOR name IN (COLUMNS(* EXCLUDE (line))))
), joint AS (
    SELECT a.name AS x, b.name AS y, a.item AS u, b.item AS v, count(*) AS n FROM cells a JOIN cells b USING (line)
    GROUP BY ALL
), terms AS (
    SELECT x, y, n, sum(n) OVER (PARTITION BY x, y) AS total, sum(n) OVER (PARTITION BY x, y, u) AS nu,
        sum(n) OVER (PARTITION BY x, y, v) AS nv
    FROM joint
), shared AS (
    SELECT x, y, sum(n / total * ln(n * total / (nu * nv))) AS information FROM terms GROUP BY ALL
)
SELECT pair.x AS feature_1, pair.y AS feature_2, a.information AS relevance_1, b.information AS relevance_2,
    pair.information AS mutual_information
FROM shared pair
JOIN shared a ON a.x = pair.x AND a.y = 'fraud_case'
JOIN shared b ON b.x = pair.y AND b.y = 'fraud_case'
WHERE 'fraud_case' NOT IN (pair.x, pair.y)
    AND if(abs(a.information - b.information) <= 1e-12, pair.x < pair.y, a.information > b.information)
