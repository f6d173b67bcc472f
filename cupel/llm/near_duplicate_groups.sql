-- The exact weighted Jaccard similarity of all texts that share a shingle, and the chains of links from 0.8 on.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS found,
        if(len(found) > 0, found, ['']) AS words
    FROM documents WHERE doc_id IS NOT NULL
),
words AS (
    SELECT row_no, doc_id, greatest(len(words) - 4, 1) AS total,
        unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS (
    SELECT row_no, doc_id, total, string_agg(word, ' ') OVER ahead AS shingle
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= total
),
weighted AS MATERIALIZED (SELECT *, count(*) AS weight FROM shingles GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM weighted AS a JOIN weighted AS b USING (shingle)
    GROUP BY a.row_no, a.doc_id, a.total, b.row_no, b.doc_id, b.total
    HAVING sum(least(a.weight, b.weight)) / (a.total + b.total - sum(least(a.weight, b.weight))) >= 0.8
),
reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, class_id, doc_id <> class_id AS is_duplicate
FROM documents LEFT JOIN (SELECT doc_id, min(other) AS class_id FROM reached GROUP BY doc_id) USING (doc_id)
