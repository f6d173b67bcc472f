-- The order lines that have several rows, and how those differ.
SELECT order_number, order_line_item, count(*) AS row_count, count(DISTINCT file_year) AS file_count,
    min(exported_at) AS first_exported_at, max(exported_at) AS last_exported_at,
    CASE
        WHEN count(DISTINCT s) = 1 THEN 'copy'
        WHEN count(DISTINCT (order_date, stock_date, product_key, customer_key, territory_key, order_quantity)) = 1
            THEN 'resent'
        ELSE 'changed'
    END AS conflict_kind
FROM raw_sales AS s
WHERE order_number <> '' AND order_line_item IS NOT NULL
GROUP BY order_number, order_line_item
HAVING count(*) > 1
