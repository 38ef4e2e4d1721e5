WITH frauds AS (
    SELECT DISTINCT customer_id FROM loan_profiles WHERE fraud_case = 1
), ends AS (
    SELECT customer_id AS person, NULL AS other FROM loans
    UNION ALL SELECT customer_id, cosigner_id FROM loans WHERE cosigner_id <> customer_id
    UNION ALL SELECT cosigner_id, customer_id FROM loans WHERE cosigner_id <> customer_id
), reached AS (
    SELECT own.customer_id, count(DISTINCT theirs.loan_id) AS n
    FROM loans own
    JOIN loans theirs ON own.loaner_id = theirs.loaner_id AND own.loan_id <> theirs.loan_id
    WHERE theirs.customer_id IN (FROM frauds)
    GROUP BY ALL
)
SELECT loan_id, l.customer_id, (l.customer_id IN (FROM frauds))::INT AS fraud,
    (SELECT count(*) FROM ends WHERE person = l.customer_id) AS degree,
    (SELECT count(DISTINCT other) FROM ends WHERE person = l.customer_id AND other IN (FROM frauds)) AS fraud_neighbors,
    coalesce(reached.n, 0) AS fraud_loaner_loans,
    (SELECT count(*) FROM loans o WHERE o.customer_id = l.customer_id AND o.loan_status = 'rejected') AS rejected_loans,
    coalesce((
        SELECT max(try_cast(credit_score AS INT)) FROM loan_profiles p
        WHERE p.customer_id = l.customer_id AND regexp_full_match(credit_score, '[0-9]{1,3}')
    ), -9999) AS credit_score,
    (SELECT count(*) FROM loans o WHERE o.loaner_id = l.loaner_id AND o.loan_status = 'rejected') AS loaner_rejected,
    coalesce(loan_type, '') AS loan_type, if(loan_status = 'pending', 'holdout', 'train') AS split_name
FROM loans l
LEFT JOIN reached USING (customer_id)
WHERE loaner_id IS NOT NULL
