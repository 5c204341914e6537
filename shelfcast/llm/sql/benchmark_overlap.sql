-- The words of each document that lie in a 13-word window of a benchmark item, or in a shorter item.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, n, unnest(range(1, len(words) - n + 2)) AS start, unnest(
        [array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM worded JOIN lengths ON NOT is_item OR n = least(len(words), 13)
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.n)) AS word
    FROM windows d JOIN windows i ON d.run = i.run AND i.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item)) AS items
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
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
