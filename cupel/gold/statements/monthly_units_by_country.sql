-- Units sold per calendar month and country.
WITH daily AS (
    SELECT order_date, territory_key, sum(order_quantity) AS units
    FROM gold.sales
    GROUP BY order_date, territory_key
)
SELECT c.year, c.month, t.country, sum(d.units) AS units
FROM daily AS d
JOIN gold.calendar AS c ON c.calendar_date = d.order_date
JOIN gold.territories AS t ON t.sales_territory_key = d.territory_key
GROUP BY c.year, c.month, t.country
