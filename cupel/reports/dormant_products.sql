-- The products without a sale in the 180 days up to the end of 2024.
SELECT p.product_key, if(max(order_date) IS NULL, 'never_sold', 'dormant') AS status,
    max(order_date) AS last_sale_date, (DATE '2024-12-31' - max(order_date))::INT AS idle_days
FROM raw_products AS p
LEFT JOIN sales AS s ON s.product_key = p.product_key AND order_quantity > 0 AND order_date <= DATE '2024-12-31'
GROUP BY p.product_key
HAVING idle_days IS NULL OR idle_days >= 180
