-- A Spark SQL feature script: one row per spell of a customer's activity, with what was bought in it.

CREATE OR REPLACE TEMPORARY VIEW dated_transactions AS
SELECT *
FROM (SELECT customer_id, strict_day(txn_date) AS day, description, account_id FROM primary_table)
WHERE customer_id IS NOT NULL AND day IS NOT NULL
/* BLOCK END -- Keep the transactions that have a customer and a real date */

-- A table function sees each group in one task. It gets days rather than transactions, so the calendar bounds a group.
CREATE OR REPLACE TEMPORARY VIEW spell_days AS
SELECT customer_id, spell_no, explode(days) AS day
FROM spells(30, TABLE(SELECT DISTINCT customer_id, day FROM dated_transactions) PARTITION BY customer_id ORDER BY day)
/* BLOCK END -- Number each customer's spells, which end after 30 days without a transaction */

CREATE OR REPLACE TEMPORARY VIEW spell_counts AS
SELECT
    customer_id,
    spell_no,
    min(day) AS first_day,
    count(*) AS n_txns,
    count_values(description) AS descriptions,
    sum_counts(value_counts(tokens(account_id))) AS account_tokens
FROM dated_transactions
JOIN spell_days USING (customer_id, day)
GROUP BY customer_id, spell_no
/* BLOCK END -- Count each spell's descriptions and tokens */

SELECT
    customer_id,
    spell_no,
    first_day,
    n_txns,
    counts_json(descriptions) AS description_counts,
    top_key(descriptions) AS top_description,
    counts_entropy(descriptions) AS entropy,
    counts_json(account_tokens) AS token_counts,
    counts_total(account_tokens) AS n_tokens
FROM spell_counts
