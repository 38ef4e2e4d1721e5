WITH txns AS (
    SELECT *, CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d-\d\d') THEN try_cast(txn_date AS DATE) END AS day,
        date_trunc('month', day)::DATE AS month_start
    FROM loan_transactions
    WHERE customer_id IS NOT NULL AND day IS NOT NULL
), months AS (
    SELECT customer_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM txns
    GROUP BY customer_id
)
SELECT m.customer_id, m.month_start, count(*) FILTER (t.month_start = m.month_start) AS n_rows,
    coalesce(sum(amount) FILTER (t.month_start = m.month_start AND isfinite(amount)), 0) AS amount,
    first(account_id ORDER BY day DESC, account_id) FILTER (account_id IS NOT NULL) AS last_account,
    avg(length(description)) FILTER (t.month_start = m.month_start) AS description_length
FROM months m
JOIN txns t ON t.customer_id = m.customer_id AND t.month_start <= m.month_start
GROUP BY ALL
