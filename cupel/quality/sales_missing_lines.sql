-- The orders that hold fewer line items than their greatest one.
SELECT order_number, max(order_line_item) AS last_line_item,
    last_line_item - count(DISTINCT order_line_item) AS missing_lines, max(exported_at) AS last_exported_at
FROM raw_sales
WHERE order_number <> '' AND order_line_item >= 1
GROUP BY order_number
HAVING missing_lines > 0
