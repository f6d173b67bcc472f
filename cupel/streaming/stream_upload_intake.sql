-- The receipt of each uploaded file.
SELECT file_url, count(*) FILTER (is_sales_file AND is_record) AS accepted_lines,
    count(*) FILTER (NOT is_sales_file OR fault IS NOT NULL) AS rejected_lines,
    CASE WHEN NOT is_sales_file THEN 'refused' WHEN rejected_lines > 0 THEN 'partial' ELSE 'complete' END AS status
FROM upload_judged
GROUP BY file_url, is_sales_file
