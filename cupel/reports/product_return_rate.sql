-- Units sold and returned per product and year.
WITH moves (product_key, year, sold, returned) AS (
    SELECT product_key, year(order_date)::INT, coalesce(order_quantity, 0), 0 FROM sales
    UNION ALL SELECT product_key, year(return_date)::INT, 0, coalesce(return_quantity, 0) FROM silver_returns
)
SELECT product_key, year, sum(sold)::BIGINT AS sold_units, sum(returned)::BIGINT AS returned_units,
    CASE WHEN sold_units > 0 THEN returned_units / sold_units END AS return_rate,
    ((sold_units - returned_units)::DECIMAL(20, 0) * product_price)::DOUBLE AS net_revenue
FROM moves LEFT JOIN raw_products USING (product_key)
WHERE product_key IS NOT NULL AND year IS NOT NULL
GROUP BY product_key, year, product_price
