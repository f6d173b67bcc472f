-- The uploaded files without a valid manifest entry.
SELECT file_url, line_count, arrived_at,
    coalesce(string_agg(DISTINCT verdict, ',' ORDER BY verdict), 'unlisted') AS reason
FROM (SELECT file_url, count(*) AS line_count, min(uploaded_at) AS arrived_at FROM upload_lines GROUP BY file_url)
LEFT JOIN upload_entries ON p_rel_url = file_url
GROUP BY file_url, line_count, arrived_at
HAVING count(*) FILTER (verdict = 'ok') = 0
