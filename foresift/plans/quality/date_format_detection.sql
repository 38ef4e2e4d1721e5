WITH cells AS (
    SELECT 'flights' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flights) UNPIVOT (s FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loan_profiles', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_profiles) UNPIVOT (s FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loan_transactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_transactions) UNPIVOT (s FOR column_name IN (COLUMNS(*)))
), formats(place, date_format) AS (VALUES
    (1, 'yyyy-MM-dd'), (2, 'dd-MM-yyyy'), (3, 'MM-dd-yyyy'), (4, 'yyyy/MM/dd'), (5, 'dd/MM/yyyy'), (6, 'MM/dd/yyyy'),
    (7, 'dd.MM.yyyy'), (8, 'yyyy-MM-dd HH:mm:ss'), (9, 'dd/MM/yy')
), parsed AS (
    SELECT *, [try_strptime(s, '%Y-%m-%d'), try_strptime(s, '%d-%m-%Y'), try_strptime(s, '%m-%d-%Y'),
        try_strptime(s, '%Y/%m/%d'), try_strptime(s, '%d/%m/%Y'), try_strptime(s, '%m/%d/%Y'),
        try_strptime(s, '%d.%m.%Y'), try_strptime(s, '%Y-%m-%d %H:%M:%S'), try_strptime(s, '%d/%m/%y')] AS readings
    FROM (SELECT *, count(*) AS n FROM cells WHERE trim(s, ' ') <> '' GROUP BY ALL)
)
SELECT table_name, column_name, date_format, sum(n)::BIGINT AS n_values,
    sum(if(readings[place] IS NOT NULL AND translate(s, '123456789', '000000000') = translate(date_format, 'yMdHms',
        '000000'),
        n, 0))::BIGINT AS n_fitting,
    n_values - n_fitting AS n_failing
FROM parsed, formats
GROUP BY table_name, column_name, date_format, place
HAVING 2 * n_fitting > n_values
QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY n_fitting DESC, place) = 1
