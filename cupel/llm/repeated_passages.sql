-- Every window of 13 words is spelled out and compared as text.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (SELECT row_no, doc_id AS holder, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 13, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (SELECT *, passage IS NOT NULL AND holder > min(holder) OVER (PARTITION BY passage) AS is_repeat FROM windows),
covered AS (
    SELECT *, bool_or(is_repeat IS TRUE) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, doc_id
