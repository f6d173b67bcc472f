-- Lines, units and revenue per order day and country.
SELECT order_date, country, count(*) AS line_count, coalesce(sum(order_quantity), 0)::BIGINT AS units,
    sum(line_revenue)::DOUBLE AS revenue
FROM priced_sales LEFT JOIN raw_territories ON sales_territory_key = territory_key
WHERE order_date IS NOT NULL
GROUP BY order_date, country
