-- Each return with each sales row of its order and product that was exported near it.
SELECT order_number, product_key, order_line_item, customer_key, order_quantity, s.exported_at AS sale_exported_at,
    return_quantity, r.exported_at AS return_exported_at
FROM raw_sales AS s JOIN raw_returns AS r USING (order_number, product_key)
WHERE order_number <> '' AND r.exported_at BETWEEN s.exported_at - INTERVAL 7 DAY AND s.exported_at + INTERVAL 60 DAY
