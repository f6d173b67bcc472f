-- Every usable column name of the uploaded sales files, with its first year and its filled values.
WITH files AS (
    SELECT file_url, names, (SELECT year(min(uploaded_at)) FROM upload_lines AS l WHERE l.file_url = h.file_url) AS year
    FROM upload_headers AS h
    WHERE is_sales_file
),
loaded AS (
    SELECT names, fields FROM upload_judged WHERE is_sales_file AND is_record
),
columns AS (
    SELECT column_name, min(year)::INT AS first_load_year
    FROM (SELECT unnest(names) AS column_name, year FROM files)
    WHERE regexp_full_match(column_name, '[a-z0-9_]+')
    GROUP BY column_name
)
SELECT *,
    (SELECT count(*) FROM loaded) AS row_count,
    (SELECT count(*) FROM loaded WHERE fields[list_position(names, column_name)] <> '') AS filled_count
FROM columns
