-- The typed records of the uploads that land in a folder whose name starts with 'Sales', numbered as in that file.
SELECT p_sink_folder || '/' || p_sink_file AS file_url, place AS line_no, u.* EXCLUDE (file_url, line_no)
FROM silver_uploads AS u
JOIN (SELECT *, row_number() OVER (PARTITION BY file_url ORDER BY line_no) AS place FROM upload_lines)
    USING (file_url, line_no)
JOIN upload_entries ON p_rel_url = u.file_url
WHERE verdict = 'ok' AND starts_with(p_sink_folder, 'Sales')
