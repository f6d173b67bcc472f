-- The windows of the items are joined, as text, to all runs of as many words in the documents.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
),
words AS (
    SELECT row_no, is_item, item_id, least(len(words), 10) AS own_size,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM words
),
windows AS (SELECT DISTINCT item_id, word, own_size AS size, run AS passage FROM runs WHERE is_item AND len(run) = own_size),
hits AS (
    SELECT row_no, windows.item_id AS item, unnest(range(place, place + size)) AS hit
    FROM runs JOIN windows USING (word)
    WHERE NOT is_item AND run[:size] = passage
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, doc_id
