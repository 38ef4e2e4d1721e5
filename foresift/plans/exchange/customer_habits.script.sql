-- A Spark SQL feature script: one row per borrower, with their number of loans and their spending habits.

CREATE OR REPLACE TEMPORARY VIEW borrowers AS
SELECT customer_id, count(*) AS n_loans
FROM primary_table
GROUP BY customer_id
/* BLOCK END -- Count each customer's loans */

CREATE OR REPLACE TEMPORARY VIEW purchase_counts AS
SELECT customer_id, purchase, count(*) AS n
FROM (SELECT customer_id, category_label(description) AS purchase FROM loan_transactions)
GROUP BY customer_id, purchase
/* BLOCK END -- Count each customer's transactions by description */

-- The counts stay rows rather than a map per customer, since one customer can have any number of descriptions.
CREATE OR REPLACE TEMPORARY VIEW purchase_habits AS
SELECT
    customer_id,
    sum(n) AS n_txns,
    min(struct(-n AS rarity, purchase)).purchase AS top_description,
    ln(sum(n)) - sum(n * ln(n)) / sum(n) AS entropy
FROM purchase_counts
GROUP BY customer_id
/* BLOCK END -- Find the commonest description and the entropy */

SELECT customer_id, n_loans, coalesce(n_txns, 0) AS n_txns, top_description, stable_round(entropy) AS entropy
FROM borrowers
LEFT JOIN purchase_habits USING (customer_id)
