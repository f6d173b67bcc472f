-- Every account's totals and the product on most of its lines.
WITH favourites AS (
    SELECT customer_key, product_key AS favourite_product_key
    FROM sales
    WHERE product_key IS NOT NULL
    GROUP BY customer_key, product_key
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY count(*) DESC, product_key) = 1
)
SELECT customer_key, count(DISTINCT order_number) AS orders, coalesce(sum(line_revenue), 0)::DOUBLE AS revenue,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date, favourite_product_key
FROM raw_customers
LEFT JOIN priced_sales USING (customer_key)
LEFT JOIN favourites USING (customer_key)
GROUP BY customer_key, favourite_product_key
