SELECT column_name, character, count(*) AS n_rows,
    sum(length(s) - length(replace(s, character, '')))::BIGINT AS occurrences, min(s) AS example
FROM loan_transactions UNPIVOT (s FOR column_name IN (account_id, txn_date, description))
JOIN unnest(string_split(';''"`*/\#&$%^~|><', '')) AS listed(character) ON contains(s, character)
GROUP BY ALL
