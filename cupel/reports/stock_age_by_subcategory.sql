-- Days from stocking to order, per subcategory.
WITH gathered AS (
    SELECT product_subcategory_key, count(*) FILTER (age < 0) AS negative_rows, count(*) FILTER (age >= 0) AS line_count,
        list(age ORDER BY age) FILTER (age >= 0) AS ages
    FROM (SELECT product_subcategory_key, (order_date - stock_date)::INT AS age FROM priced_sales)
    WHERE age IS NOT NULL
    GROUP BY product_subcategory_key
)
SELECT product_subcategory_key, negative_rows, line_count, list_avg(ages) AS mean_days,
    ages[(line_count + 1) // 2] AS median_days, ages[(9 * line_count + 9) // 10] AS p90_days
FROM gathered
