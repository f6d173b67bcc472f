-- The annual files' order lines, and those of the first upload of each content.
WITH files AS (
    SELECT file_url, min(uploaded_at) AS arrived_at, list(line_text ORDER BY line_no) AS content
    FROM upload_lines
    GROUP BY file_url
)
SELECT 'annual' AS origin, * EXCLUDE (file_year, exported_at) FROM silver_sales
UNION ALL
SELECT 'upload', * EXCLUDE (file_url, line_no)
FROM silver_uploads
WHERE file_url IN (SELECT first(file_url ORDER BY arrived_at, file_url) FROM files GROUP BY content)
