-- Each product's last successor, found by walking back from the products that have none.
WITH RECURSIVE walks (product_key, current_product_key, hops, status) AS (
    SELECT product_key, product_key, 0, if(replaced_by_key IS NULL, 'resolved', 'dangling')
    FROM raw_products
    WHERE replaced_by_key IS NULL OR replaced_by_key NOT IN (SELECT product_key FROM raw_products)
    UNION ALL
    SELECT p.product_key, current_product_key, hops + 1, status
    FROM walks JOIN raw_products AS p ON p.replaced_by_key = walks.product_key
),
sold AS (
    SELECT product_key, sum(order_quantity) AS units FROM raw_sales GROUP BY product_key
)
SELECT product_key, current_product_key, hops, coalesce(status, 'loop') AS status,
    coalesce(units, 0)::BIGINT AS own_units,
    CASE WHEN hops IS NOT NULL THEN sum(own_units) OVER (PARTITION BY current_product_key) END::BIGINT AS lineage_units
FROM raw_products LEFT JOIN walks USING (product_key) LEFT JOIN sold USING (product_key)
