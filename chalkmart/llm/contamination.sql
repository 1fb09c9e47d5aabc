WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
items AS (
    SELECT id, words, least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
item_windows AS (
    SELECT DISTINCT id AS item_id, words[start:start + width - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM items)),
document_windows AS (
    SELECT id AS doc_id, width, unnest(starts) AS start,
        unnest([words[start:start + width - 1] FOR start IN starts]) AS passage
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts
        FROM texts, (SELECT DISTINCT width FROM items) WHERE NOT is_item)),
hit_words AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + width)) AS position
    FROM document_windows JOIN item_windows USING (passage)),
found AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON id = doc_id WHERE NOT is_item
