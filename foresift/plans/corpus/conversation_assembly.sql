SELECT conv_id, count(*) AS n_turns, coalesce(string_agg(text, chr(10) || chr(10) ORDER BY place), '') AS transcript,
    last(turn ORDER BY place) AS last_turn, last(role ORDER BY place) AS last_role,
    last(text ORDER BY place) AS last_text
FROM (SELECT *, row_number() OVER (ORDER BY turn NULLS FIRST, text NULLS FIRST, role NULLS FIRST) AS place
    FROM conversations)
GROUP BY conv_id
