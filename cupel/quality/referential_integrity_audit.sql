-- The nulls and orphans of each foreign key.
WITH links (link, table_name, column_name) AS (
    VALUES (1, 'raw_sales', 'product_key'), (2, 'raw_sales', 'customer_key'), (3, 'raw_sales', 'territory_key'),
        (4, 'raw_sales', 'order_date'), (5, 'raw_returns', 'product_key'), (6, 'raw_returns', 'territory_key'),
        (7, 'raw_returns', 'return_date'), (8, 'raw_products', 'product_subcategory_key'),
        (9, 'raw_subcategories', 'product_category_key')
),
uses (link, value, known) AS (
    SELECT 1, product_key::VARCHAR, product_key IN (SELECT product_key FROM raw_products) FROM sales
    UNION ALL SELECT 2, customer_key, customer_key IN (SELECT customer_key FROM raw_customers) FROM sales
    UNION ALL SELECT 3, territory_key, territory_key IN (SELECT sales_territory_key FROM raw_territories) FROM sales
    UNION ALL SELECT 4, order_date, order_date IN (SELECT calendar_date FROM silver_calendar) FROM sales
    UNION ALL SELECT 5, product_key, product_key IN (SELECT product_key FROM raw_products) FROM silver_returns
    UNION ALL SELECT 6, territory_key, territory_key IN (SELECT sales_territory_key FROM raw_territories)
    FROM silver_returns
    UNION ALL SELECT 7, return_date, return_date IN (SELECT calendar_date FROM silver_calendar) FROM silver_returns
    UNION ALL SELECT 8, product_subcategory_key,
        product_subcategory_key IN (SELECT product_subcategory_key FROM raw_subcategories)
    FROM raw_products
    UNION ALL SELECT 9, product_category_key, product_category_key IN (SELECT product_category_key FROM raw_categories)
    FROM raw_subcategories
)
SELECT table_name, column_name, count(uses.link) AS row_count, count(uses.link) - count(value) AS null_rows,
    count(value) FILTER (known IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (known IS NOT TRUE) AS orphan_values
FROM links LEFT JOIN uses ON uses.link = links.link
GROUP BY table_name, column_name
