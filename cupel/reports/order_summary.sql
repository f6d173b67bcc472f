-- One row per order.
SELECT order_number, min(order_date) AS order_date, min(customer_key) AS customer_key, count(*) AS line_count,
    count(DISTINCT product_key) AS products,
    count(*) FILTER (order_quantity IS NULL OR product_price IS NULL) AS unpriced_lines,
    coalesce(sum(order_quantity), 0)::BIGINT AS units, sum(line_revenue)::DOUBLE AS revenue
FROM priced_sales
WHERE order_number IS NOT NULL
GROUP BY order_number
