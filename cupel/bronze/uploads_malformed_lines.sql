-- All lines of files that are no sales files, and the faulty lines of the others.
SELECT file_url, line_no, line_text, if(is_sales_file, fault, 'no_header') AS reason
FROM upload_judged
WHERE reason IS NOT NULL
