-- The returns of each order and product against its sales.
WITH returned AS (
    SELECT order_number, product_key, sum(coalesce(return_quantity, 0))::BIGINT AS returned_units,
        min(return_date) AS returned_on
    FROM silver_returns
    WHERE order_number IS NOT NULL AND product_key IS NOT NULL
    GROUP BY ALL
),
sold AS (
    SELECT order_number, product_key, sum(coalesce(order_quantity, 0))::BIGINT AS sold_units, min(order_date) AS ordered_on
    FROM sales
    GROUP BY ALL
)
SELECT order_number, product_key, returned_units, sold_units, (returned_on - ordered_on)::INT AS days_to_return,
    CASE
        WHEN sold_units IS NULL THEN 'no_sale'
        WHEN days_to_return < 0 THEN 'before_order'
        WHEN returned_units > sold_units THEN 'over_returned'
        ELSE 'ok'
    END AS verdict
FROM returned LEFT JOIN sold USING (order_number, product_key)
