-- The unreadable values of each date column, and whether they fail its dataset.
WITH columns (dataset, column_name) AS (
    VALUES ('calendar', 'calendar_date'), ('customers', 'birth_date'), ('returns', 'return_date'),
        ('sales', 'order_date'), ('sales', 'stock_date')
),
cells (column_name, value) AS (
    SELECT 'calendar_date', calendar_date FROM raw_calendar
    UNION ALL SELECT 'birth_date', birth_date FROM raw_customers
    UNION ALL SELECT 'return_date', return_date FROM raw_returns
    UNION ALL SELECT 'order_date', order_date FROM raw_sales
    UNION ALL SELECT 'stock_date', stock_date FROM raw_sales
),
findings AS (
    SELECT dataset, columns.column_name, count(cells.column_name) AS row_count,
        count(*) FILTER (value <> '' AND day IS NULL) AS bad_values,
        min(value) FILTER (value <> '' AND day IS NULL) AS example
    FROM columns
    LEFT JOIN cells ON cells.column_name = columns.column_name
    LEFT JOIN days ON text = value
    GROUP BY ALL
)
SELECT dataset, column_name, bad_values, example,
    if(sum(bad_values) OVER (PARTITION BY dataset) > 0, 'failed', 'loaded') AS status,
    if(status = 'failed', 0, row_count) AS silver_rows
FROM findings
