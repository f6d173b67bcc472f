-- The first type that fits all non-empty values of each upload's columns.
WITH columns AS (
    SELECT file_url, generate_subscripts(written_names, 1)::INT AS column_position, unnest(written_names) AS column_name
    FROM upload_headers
),
cells AS (
    SELECT file_url, generate_subscripts(fields, 1)::INT AS column_position, unnest(fields) AS value
    FROM upload_judged
    WHERE is_record
)
SELECT file_url, column_position, column_name, count(value) AS filled_count,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS INT) IS NOT NULL) THEN 'int'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
        WHEN bool_and(value IN (SELECT text FROM days)) THEN 'date'
        ELSE 'string'
    END AS inferred_type
FROM columns LEFT JOIN (SELECT * FROM cells WHERE value <> '') USING (file_url, column_position)
GROUP BY file_url, column_position, column_name
