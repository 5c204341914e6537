-- Where each document names the MIT, Apache or General Public License.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), named AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER in_order AS pair,
        CASE
            WHEN pair = 'mit license' THEN 'mit'
            WHEN pair = 'apache license' THEN 'apache'
            WHEN pair = 'general public' AND lead(word, 2) OVER in_order = 'license' THEN 'gpl'
        END AS label
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(place) AS n_words,
    count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN named USING (doc_id)
GROUP BY doc_id
