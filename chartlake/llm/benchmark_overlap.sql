WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), items AS (
    SELECT DISTINCT id AS item_id, least(len(words), 13) AS size, unnest(
        list_transform(range(1, greatest(len(words) - 11, 2)), lambda i: array_to_string(words[i:i + 12], ' '))) AS run
    FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(
        list_transform(range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' '))) AS run
    FROM texts, (SELECT DISTINCT size FROM items) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
        FROM runs JOIN items USING (size, run))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON doc_id = id WHERE NOT is_item
