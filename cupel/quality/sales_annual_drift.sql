-- Each annual file's distribution of keys and quantities against that of the year before.
WITH cells AS (
    SELECT file_year,
        unnest(['order_line_item', 'product_key', 'customer_key', 'territory_key', 'order_quantity']) AS column_name,
        unnest([order_line_item, product_key, customer_key, territory_key, order_quantity]) AS value
    FROM raw_sales
),
sizes AS (
    SELECT file_year, count(*) AS size FROM raw_sales GROUP BY file_year
),
counts AS (
    SELECT y.file_year, column_name, y.size AS row_count, p.size AS previous_row_count, value,
        count(*) FILTER (c.file_year = y.file_year) AS now, count(*) FILTER (c.file_year = p.file_year) AS before
    FROM sizes AS y
    JOIN sizes AS p ON p.file_year = y.file_year - 1
    JOIN cells AS c ON c.file_year IN (y.file_year, p.file_year)
    GROUP BY ALL
)
SELECT file_year, column_name, row_count, previous_row_count,
    coalesce(sum(now) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) FILTER (before = 0) AS new_values, count(value) FILTER (now = 0) AS lost_values,
    sum(abs(now * previous_row_count - before * row_count)) / (2 * row_count * previous_row_count) AS shift
FROM counts
GROUP BY file_year, column_name, row_count, previous_row_count
