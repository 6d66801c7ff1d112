WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT DISTINCT id AS item_id, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM (SELECT *, least(len(words), 10) AS size,
                 unnest(generate_series(1, greatest(len(words) - 9, 1))) AS start
          FROM worded WHERE is_item AND len(words) > 0)
), document_windows AS (
    SELECT id, start, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM (SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS start
          FROM worded, (SELECT DISTINCT size FROM item_windows) WHERE NOT is_item)
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT id, item_id, unnest(range(start, start + size)) AS place
          FROM document_windows JOIN item_windows USING (size, passage))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
