-- The ten products with the most revenue in each country and year.
SELECT country, year(order_date)::INT AS order_year,
    (row_number() OVER (PARTITION BY country, order_year ORDER BY sum(line_revenue) DESC, product_key))::INT AS revenue_rank,
    product_key, product_name, coalesce(sum(order_quantity), 0)::BIGINT AS units, sum(line_revenue)::DOUBLE AS revenue
FROM priced_sales
JOIN raw_products USING (product_key)
JOIN raw_territories ON sales_territory_key = territory_key
WHERE order_date IS NOT NULL
GROUP BY country, order_year, product_key, product_name
QUALIFY revenue_rank <= 10
