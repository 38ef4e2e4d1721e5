-- The window columns of loan_feature_recipe, one row per loan and window. The rest of that job allows several answers.
WITH points AS (
    SELECT loan_id, customer_id, CASE WHEN regexp_full_match(loan_date, '\d{4}-\d\d-\d\d')
        THEN try_cast(loan_date AS DATE) END AS cutoff, days
    FROM loans, (VALUES (7), (30)) AS windows(days)
), txns AS (
    SELECT customer_id, CASE WHEN regexp_full_match(txn_date, '\d{4}-\d\d-\d\d')
        THEN try_cast(txn_date AS DATE) END AS txn_day,
        if(isnan(amount), NULL, amount) AS amount
    FROM loan_transactions
), seen AS (
    SELECT loan_id, days, amount, cutoff - txn_day AS age,
        txn_day - lag(txn_day) OVER (PARTITION BY loan_id, days ORDER BY txn_day) AS gap
    FROM points p
    LEFT JOIN txns t ON p.customer_id = t.customer_id AND txn_day >= cutoff - days AND txn_day < cutoff
)
SELECT loan_id, days, count(age) AS n,
    sum(amount), min(amount), max(amount), avg(amount), median(amount), stddev_pop(amount),
    sum(age), min(age), max(age), avg(age), median(age), stddev_pop(age),
    sum(gap), min(gap), max(gap), avg(gap), median(gap), stddev_pop(gap)
FROM seen
GROUP BY ALL
