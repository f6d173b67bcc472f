-- The silver values that several source values turn into.
WITH recoded (column_name, source, silver_value) AS (
    SELECT 'order_number', order_number, replace(order_number, 'S', 'T') FROM raw_sales
    UNION ALL SELECT 'product_sku', product_sku, split_part(product_sku, '-', 1) FROM raw_products
    UNION ALL SELECT 'product_name', product_name, split_part(product_name, ' ', 1) FROM raw_products
)
SELECT column_name, silver_value, count(DISTINCT source) AS source_values, count(*) AS row_count,
    min(source) AS least_source, max(source) AS greatest_source
FROM recoded
WHERE source <> ''
GROUP BY column_name, silver_value
HAVING source_values > 1
