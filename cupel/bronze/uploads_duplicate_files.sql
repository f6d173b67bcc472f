-- Each upload with the earliest one that has the same lines in the same order.
WITH files AS (
    SELECT file_url, count(*) AS line_count, min(uploaded_at) AS arrived_at, list(line_text ORDER BY line_no) AS content
    FROM upload_lines
    GROUP BY file_url
)
SELECT file_url, line_count, arrived_at,
    if(line_count = 1, file_url, first(file_url) OVER (PARTITION BY content ORDER BY arrived_at, file_url)) AS original_url,
    original_url <> file_url AS is_duplicate
FROM files
