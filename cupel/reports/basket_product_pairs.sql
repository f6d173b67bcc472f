-- The product pairs that share at least three orders.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS baskets
    FROM (SELECT DISTINCT order_number, product_key FROM raw_sales WHERE order_number <> '' AND product_key IS NOT NULL)
)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_baskets,
    count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
    count(*) * (SELECT count(DISTINCT order_number) FROM items) / (a.baskets * b.baskets) AS lift
FROM items AS a JOIN items AS b ON a.order_number = b.order_number AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.baskets, b.baskets
HAVING count(*) >= 3
