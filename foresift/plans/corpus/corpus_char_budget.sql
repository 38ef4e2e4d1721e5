WITH placed AS (
    SELECT doc_id, 'doc_' || doc_id || '.md' AS file_name, coalesce(text, '') AS body,
        (sum(length(body)) OVER (ORDER BY file_name) - length(body))::BIGINT AS chars_before,
        if(chars_before < 300000, left(body, 300000 - chars_before), NULL) AS snippet
    FROM documents
)
SELECT doc_id, file_name, chars_before, coalesce(length(snippet), 0) AS kept_chars, snippet FROM placed
