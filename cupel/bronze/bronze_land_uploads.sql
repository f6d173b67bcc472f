-- Each valid entry's file: its lines in order, each ended by a line feed.
WITH contents AS (
    SELECT file_url, string_agg(line_text || chr(10), '' ORDER BY line_no) AS content
    FROM upload_lines
    GROUP BY file_url
)
SELECT p_sink_folder, p_sink_file, p_rel_url,
    strlen(content) - strlen(replace(content, chr(10), '')) AS line_count,
    strlen(content) AS byte_count,
    sha256(content) AS content_sha256
FROM upload_entries JOIN contents ON file_url = p_rel_url
WHERE verdict = 'ok'
