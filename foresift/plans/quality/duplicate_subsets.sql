WITH combinations AS (
    SELECT grouping(customer_id, account_id, txn_date, amount, description) AS left_out, count(*) AS n
    FROM (SELECT * REPLACE (if(isnan(amount), NULL, amount) AS amount) FROM loan_transactions)
    GROUP BY CUBE (customer_id, account_id, txn_date, amount, description)
), sets AS (
    SELECT left_out, [i FOR i IN range(1, 6) IF left_out & (1 << (5 - i)) = 0] AS places,
        sum(n - 1)::BIGINT AS n_duplicates, 100 * n_duplicates / sum(n) AS pct,
        sum(n_duplicates) FILTER (left_out = 0) OVER () AS whole
    FROM combinations
    GROUP BY left_out
)
SELECT (row_number() OVER (ORDER BY left_out > 0, n_duplicates DESC, len(places), places) - 1)::INT AS subset_rank,
    array_to_string(list_select(['customer_id', 'account_id', 'txn_date', 'amount', 'description'], places), ',')
        AS column_set,
    n_duplicates, pct
FROM sets
WHERE whole > 0 AND (left_out = 0 OR (len(places) >= 2 AND n_duplicates > whole))
QUALIFY subset_rank <= 3
