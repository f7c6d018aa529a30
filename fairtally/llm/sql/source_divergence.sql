WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), terms AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) + 5 AS smoothed
    FROM terms GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, smoothed, count(doc_id) AS cnt
    FROM sources JOIN kept USING (lang) LEFT JOIN terms USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, cnt,
           1 + 1000000000::HUGEINT * (cnt + 5) // sum(cnt + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * smoothed // sum(smoothed) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)
), scored AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM sources a
    JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE cnt > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM scored
QUALIFY part = 'pair' OR rank <= 50
