-- The files and data lines of the landed folders whose name starts with 'Sales'.
SELECT p_sink_folder AS folder,
    count(*) FILTER (is_first) AS file_count,
    count(*) FILTER (is_first AND NOT ends_with(p_sink_file, '.csv')) AS odd_endings,
    count(*) FILTER (NOT is_first AND line_text <> '') AS data_lines
FROM upload_entries JOIN upload_texts ON file_url = p_rel_url
WHERE verdict = 'ok' AND starts_with(p_sink_folder, 'Sales')
GROUP BY p_sink_folder
