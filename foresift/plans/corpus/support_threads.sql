WITH RECURSIVE links AS (
    SELECT unnest([post_id, in_response_to]) AS a, unnest([in_response_to, post_id]) AS b
    FROM support_posts
    WHERE in_response_to IS NOT NULL AND (author_id = 'AskVelmoq' OR contains(body, 'AskVelmoq'))
), reached(node, origin) AS (
    SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = node
)
SELECT thread_id, count(post_id) AS n_posts,
    regexp_replace(coalesce(string_agg(body, chr(10) || chr(10) ORDER BY created_at, post_id), ''),
        '[Vv]elmoq', 'AwesomeStore', 'g') AS conversation
FROM (SELECT node, min(origin) AS thread_id FROM reached GROUP BY node)
LEFT JOIN support_posts ON post_id = node
GROUP BY thread_id
