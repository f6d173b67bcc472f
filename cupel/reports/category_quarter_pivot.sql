-- Each category's revenue per quarter, and its share of the year.
SELECT year(order_date)::INT AS order_year, c.product_category_key, category_name,
    sum(if(quarter(order_date) = 1, line_revenue, 0))::DOUBLE AS q1_revenue,
    sum(if(quarter(order_date) = 2, line_revenue, 0))::DOUBLE AS q2_revenue,
    sum(if(quarter(order_date) = 3, line_revenue, 0))::DOUBLE AS q3_revenue,
    sum(if(quarter(order_date) = 4, line_revenue, 0))::DOUBLE AS q4_revenue,
    sum(line_revenue) / nullif(sum(sum(line_revenue)) OVER (PARTITION BY order_year), 0) AS year_share
FROM priced_sales
LEFT JOIN raw_subcategories AS s USING (product_subcategory_key)
LEFT JOIN raw_categories AS c ON c.product_category_key = s.product_category_key
WHERE order_date IS NOT NULL
GROUP BY order_year, c.product_category_key, category_name
