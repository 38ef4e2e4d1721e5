WITH kinds AS (
    SELECT 'loan_profiles' AS table_name, column_name, column_type FROM (DESCRIBE loan_profiles)
    UNION ALL SELECT 'policies', column_name, column_type FROM (DESCRIBE policies)
), cells AS (
    SELECT 'loan_profiles' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_profiles) UNPIVOT (s FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'policies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM policies) UNPIVOT (s FOR column_name IN (COLUMNS(*)))
), known AS (
    SELECT table_name, column_name, column_type, if(column_type = 'DOUBLE' AND s LIKE '%nan', NULL, s) AS v,
        try_cast(v AS DOUBLE) AS x, translate(trim(v, ' '), ',$', '') AS bare
    FROM kinds
    LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(v) AS n_values, CASE
    WHEN column_type = 'VARCHAR' THEN CASE
        WHEN bool_and(lower(trim(v, ' ')) IN ('yes', 'y', 'true', '1', 'no', 'n', 'false', '0')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(bare, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(bare, '[+-]?\d+(\.\d*)?')) THEN 'float' END
    WHEN column_type = 'DOUBLE' AND bool_and(isfinite(x) AND x = floor(x)) THEN 'integer'
    WHEN column_type IN ('INTEGER', 'BIGINT') AND bool_and(x IN (0, 1)) THEN 'boolean' END AS suggested_type
FROM known
GROUP BY table_name, column_name, column_type
