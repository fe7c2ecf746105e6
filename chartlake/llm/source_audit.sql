WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), terms AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term,
           1 + 1000000000 * (count(*)::HUGEINT + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM terms GROUP BY lang, term HAVING count(DISTINCT doc) >= 10
), groups AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, q, coalesce(used, 0) AS uses,
           1 + 1000000000 * (coalesce(used, 0)::HUGEINT + 2) // sum(coalesce(used, 0) + 2) OVER (PARTITION BY lang, source) AS p
    FROM groups JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS used FROM terms GROUP BY ALL) USING (lang, source, term)
), differences AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN differences d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
