WITH entries AS (
    SELECT request_id, unnest(explanations) AS entry, generate_subscripts(explanations, 1) - 1 AS list_index
    FROM prediction_log
)
SELECT request_id, entry.feature AS feature, list_index::INT AS list_index, entry.strength AS strength
FROM entries
WHERE entry.feature IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id, entry.feature ORDER BY list_index DESC) = 1
