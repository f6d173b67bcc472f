-- Nulls, distinct values and odd text in each column of the four large tables.
WITH cells AS (
    SELECT 'raw_sales' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sales) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_returns', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_returns) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products) UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT c.table_name, c.column_name, count(name) AS row_count, count(name) - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN data_type = 'VARCHAR' THEN count(*) FILTER (value = '') END AS empty_count,
    CASE WHEN data_type = 'VARCHAR' THEN count(*) FILTER (value LIKE ' %' OR value LIKE '% ') END AS padded_count,
    CASE WHEN data_type = 'VARCHAR' THEN max(length(value))::INT END AS max_length
FROM information_schema.columns AS c
LEFT JOIN cells ON cells.table_name = c.table_name AND name = c.column_name
WHERE c.table_name IN ('raw_sales', 'raw_returns', 'raw_customers', 'raw_products')
GROUP BY c.table_name, c.column_name, data_type
