WITH points AS (
    SELECT loan_id, customer_id, CASE WHEN regexp_full_match(loan_date, '\d{4}-\d\d-\d\d')
        THEN try_cast(loan_date AS DATE) END AS cutoff,
        window_days
    FROM loans, (VALUES (7), (30)) AS windows(window_days)
), txns AS (
    SELECT *, CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d-\d\d') THEN try_cast(txn_date AS DATE) END AS txn_day
    FROM loan_transactions
), seen AS (
    SELECT * FROM points JOIN txns USING (customer_id) WHERE txn_day >= cutoff - window_days AND txn_day < cutoff
), items AS (
    SELECT loan_id, window_days, 'description' AS attribute, coalesce(description, '==Missing==') AS item FROM seen
    UNION ALL SELECT loan_id, window_days, 'weekday', (isodow(txn_day) - 1)::VARCHAR FROM seen
    UNION ALL SELECT loan_id, window_days, 'monthday', day(txn_day)::VARCHAR FROM seen
    UNION ALL
    SELECT loan_id, window_days, 'account_token', unnest(regexp_extract_all(lower(account_id), '[\pL\pN_]{2,}'))
    FROM seen
), counted AS (
    SELECT *, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY loan_id, window_days, attribute) AS p
    FROM items
    GROUP BY loan_id, window_days, attribute, item
)
SELECT loan_id, window_days, attribute, sum(n)::BIGINT AS n_values, count(*) AS n_unique,
    first(item ORDER BY n DESC, item) AS most_frequent, abs(sum(p * ln(p))) AS entropy,
    to_json(map(list(item ORDER BY item), list(n ORDER BY item)))::VARCHAR AS value_counts
FROM counted
GROUP BY ALL
