WITH RECURSIVE counted AS (
    SELECT column_name, variant, count(*) AS n_rows
    FROM (
        SELECT 'description' AS column_name, description AS variant FROM loan_transactions
        UNION ALL SELECT 'emp_title', emp_title FROM loan_profiles
    )
    GROUP BY 1, 2
    QUALIFY variant IS NOT NULL AND n_rows >= 2 AND 1000 * n_rows >= sum(n_rows) OVER (PARTITION BY column_name)
), spaced AS (
    SELECT *, regexp_replace(lower(variant), '[\s\v\x{85}\pZ]+', ' ', 'g') AS s FROM counted
), formed AS (
    SELECT *, trim(array_to_string(
        [if(s[i] IN ('-', '.', ',') AND NOT regexp_full_match(s[i + 1], '[\pL\pN_]'), ' ', s[i])
            FOR i IN range(1, len(s) + 2)], ''), ' ') AS form
    FROM spaced
), sets AS (
    SELECT *, list_distinct([form] || [word FOR word IN string_split(form, ' ') IF word <> '']) AS parts FROM formed
), links AS (
    SELECT column_name, a.variant AS one, b.variant AS other
    FROM sets a
    JOIN sets b USING (column_name)
    WHERE 5 * len(list_intersect(a.parts, b.parts)) >= 4 * list_unique(a.parts || b.parts)
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.column_name, r.one, l.other FROM reached r JOIN links l ON l.column_name = r.column_name
        AND l.one = r.other
)
SELECT r.column_name, one AS variant, max(c.n_rows) FILTER (one = other) AS n_rows,
    first(other ORDER BY c.n_rows DESC, other) AS representative, sum(c.n_rows)::BIGINT AS group_rows
FROM reached r
JOIN counted c ON c.column_name = r.column_name AND c.variant = other
GROUP BY 1, 2
HAVING count(*) > 1
