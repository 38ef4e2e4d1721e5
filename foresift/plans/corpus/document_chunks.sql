SELECT doc_id, (start // 1000)::INT AS chunk_no, start::INT AS start_offset, source,
    substr(text, start + 1, 2000) AS chunk_text
FROM (SELECT *, unnest(range(0, length(text), 1000)) AS start FROM documents)
WHERE start = 0 OR start + 1000 < length(text)
