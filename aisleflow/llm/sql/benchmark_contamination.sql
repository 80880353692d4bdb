WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size, unnest(
        [array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]
    ) AS passage
    FROM split
    WHERE kind = 'item' AND len(words) > 0
), passages AS (
    SELECT id, unnest(range(1, len(words) - size + 2)) AS start, unnest(
        [array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]
    ) AS passage
    FROM split, (SELECT DISTINCT size FROM windows)
    WHERE kind = 'document'
), hit_words AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM passages JOIN windows USING (passage)
), hits AS (
    SELECT id, count(DISTINCT word) AS words_hit, list_sort(list_distinct(list(item))) AS items
    FROM hit_words
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(words_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE kind = 'document'
