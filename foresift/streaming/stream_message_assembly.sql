WITH known AS (
    SELECT DISTINCT * FROM agent_events WHERE event_type IN ('START', 'CONTENT', 'CHUNK', 'END')
), messages AS (
    SELECT chat_id, message_id,
        coalesce(string_agg(delta_text, '' ORDER BY event_id) FILTER (event_type IN ('CONTENT', 'CHUNK')), '')
            AS content,
        first(if(event_type = 'START' AND author_role <> '', author_role, 'assistant') ORDER BY event_id)
            AS author_role,
        first(ts ORDER BY event_id) AS created_at, count(*) AS n_events, min(event_id) AS opening,
        bool_or(event_type IN ('END', 'CHUNK')) AS finished
    FROM known
    GROUP BY chat_id, message_id
)
SELECT * EXCLUDE (opening, finished), NOT finished AND NOT EXISTS (
    FROM known e WHERE e.chat_id = m.chat_id AND e.message_id <> m.message_id AND e.event_id > opening
) AS in_progress
FROM messages m
