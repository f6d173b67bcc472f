-- Every sales row with its day, customer, product hierarchy and territory.
SELECT order_number, order_line_item, order_date, year, month, customer_key, full_name,
    product_key, product_sku, product_name, subcategory_name, nullif(category_name, '') AS category_name,
    territory_key, region, country, continent, order_quantity,
    (order_quantity::DECIMAL(20, 0) * product_price)::DOUBLE AS revenue
FROM silver_sales
LEFT JOIN (SELECT DISTINCT * FROM silver_calendar) ON calendar_date = order_date
LEFT JOIN silver_customers USING (customer_key)
LEFT JOIN silver_products USING (product_key)
LEFT JOIN silver_subcategories USING (product_subcategory_key)
LEFT JOIN raw_categories USING (product_category_key)
LEFT JOIN silver_territories ON sales_territory_key = territory_key
