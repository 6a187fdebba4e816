WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), item_windows AS (
    SELECT id AS item_id, words[start:start + width - 1] AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items)
), document_windows AS (
    SELECT id AS doc_id, start, width, words[start:start + width - 1] AS phrase
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS start
        FROM (SELECT id, words, unnest((SELECT list(DISTINCT width) FROM items)) AS width FROM worded WHERE NOT is_item))
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
        FROM document_windows JOIN item_windows USING (phrase))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
