WITH txns AS (
    SELECT *, CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d-\d\d') THEN try_cast(txn_date AS DATE) END AS day
    FROM loan_transactions
), accounts AS (
    SELECT customer_id, min(CASE WHEN regexp_full_match(loan_date, '\d{4}-\d\d-\d\d')
        THEN try_cast(loan_date AS DATE) END) AS opened
    FROM loans
    GROUP BY ALL
), days AS (
    SELECT customer_id, unnest(generate_series(opened, (SELECT max(day) FROM txns), INTERVAL 1 DAY))::DATE AS day
    FROM accounts
), weeks AS (
    SELECT customer_id, date_trunc('week', day)::DATE AS week_start,
        sum(amount) FILTER (isfinite(amount)) AS week_amount
    FROM days
    LEFT JOIN txns USING (customer_id, day)
    GROUP BY ALL
)
SELECT *, sum(week_amount) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS last_4_weeks,
    sum(week_amount) OVER (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS last_12_weeks
FROM weeks
WINDOW w AS (PARTITION BY customer_id ORDER BY week_start)
