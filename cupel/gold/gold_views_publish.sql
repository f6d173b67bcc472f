-- The columns and rows of each gold view, from those of its source table.
WITH views (view_name, table_name, added, row_count) AS (
    SELECT 'gold.calendar', 'raw_calendar', ',month,year', count(*) FROM raw_calendar
    UNION ALL SELECT 'gold.customers', 'raw_customers', ',full_name', count(*) FROM raw_customers
    UNION ALL SELECT 'gold.products', 'raw_products', '', count(*) FROM raw_products
    UNION ALL SELECT 'gold.returns', 'raw_returns', '', count(*) FROM raw_returns
    UNION ALL SELECT 'gold.sales', 'raw_sales', ',multiply', count(*) FROM raw_sales
    UNION ALL SELECT 'gold.subcat', 'raw_subcategories', '', count(*) FROM raw_subcategories
    UNION ALL SELECT 'gold.territories', 'raw_territories', '', count(*) FROM raw_territories
)
SELECT view_name, string_agg(column_name, ',' ORDER BY ordinal_position) || added AS column_names, row_count
FROM views JOIN information_schema.columns USING (table_name)
GROUP BY view_name, added, row_count
