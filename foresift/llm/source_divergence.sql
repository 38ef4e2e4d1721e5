WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3
), counts AS (
    SELECT lang, source, term, lang_n, count(doc) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT
        lang, source, term, n,
        1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER own AS p,
        1 + 1000000000::HUGEINT * (lang_n + 1) // sum(lang_n + 1) OVER own AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term IS NOT DISTINCT FROM b.term AND a.source <> b.source
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT
    lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
