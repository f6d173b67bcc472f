-- The keys that facts use and their dimension lacks.
WITH uses (dimension, key_value, is_sale, exported_at) AS (
    SELECT unnest(['products', 'customers', 'territories']), unnest([product_key, customer_key, territory_key]),
        true, exported_at
    FROM raw_sales
    UNION ALL
    SELECT unnest(['products', 'territories']), unnest([product_key, territory_key]), false, exported_at
    FROM raw_returns
),
members (dimension, key_value) AS (
    SELECT 'products', product_key FROM raw_products
    UNION ALL SELECT 'customers', customer_key FROM raw_customers
    UNION ALL SELECT 'territories', sales_territory_key FROM raw_territories
)
SELECT dimension, key_value, count(*) FILTER (is_sale) AS sales_rows, count(*) FILTER (NOT is_sale) AS return_rows,
    min(exported_at) AS first_seen_at, max(exported_at) AS last_seen_at
FROM uses ANTI JOIN members USING (dimension, key_value)
WHERE key_value IS NOT NULL
GROUP BY dimension, key_value
