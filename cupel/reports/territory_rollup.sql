-- Lines, orders, customers and revenue at the four levels of the geography.
SELECT
    CASE grouping(continent, country, region)
        WHEN 0 THEN 'region' WHEN 1 THEN 'country' WHEN 3 THEN 'continent' ELSE 'total'
    END AS level,
    continent, country, region, count(*) AS line_count, count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_key) AS customers, sum(line_revenue)::DOUBLE AS revenue
FROM priced_sales LEFT JOIN raw_territories ON sales_territory_key = territory_key
GROUP BY ROLLUP (continent, country, region)
HAVING count(*) > 0
