WITH counted AS (
    SELECT customer_id, coalesce(description, '==Missing==') AS item, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY customer_id) AS p
    FROM loan_transactions
    GROUP BY 1, 2
)
SELECT customer_id, n_loans, coalesce(sum(n), 0)::BIGINT AS n_txns,
    first(item ORDER BY n DESC, item) AS top_description, abs(sum(p * ln(p))) AS entropy
FROM (SELECT customer_id, count(*) AS n_loans FROM loans GROUP BY ALL)
LEFT JOIN counted USING (customer_id)
GROUP BY ALL
