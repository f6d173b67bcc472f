-- The latest version of each order line, less the returned units that earlier lines of its order and product leave.
WITH lines AS (
    SELECT *, greatest(coalesce(order_quantity, 0), 0) AS room
    FROM keyed_silver_sales
    WHERE source_order_number IS NOT NULL AND order_line_item IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_order_number, order_line_item
        ORDER BY exported_at DESC, order_quantity DESC NULLS LAST, product_key DESC NULLS LAST,
            customer_key DESC NULLS LAST, territory_key DESC NULLS LAST, order_date DESC NULLS LAST,
            stock_date DESC NULLS LAST, file_year DESC
    ) = 1
),
returned AS (
    SELECT order_number AS source_order_number, product_key, sum(return_quantity) AS units
    FROM raw_returns WHERE return_quantity > 0 GROUP BY ALL
),
netted AS (
    SELECT *, least(room, greatest(coalesce(units, 0) + room - sum(room) OVER item, 0))::BIGINT AS returned_units
    FROM lines LEFT JOIN returned USING (source_order_number, product_key)
    WINDOW item AS (PARTITION BY source_order_number, product_key ORDER BY order_line_item)
)
SELECT source_order_number, order_line_item, order_date, product_key, customer_key, territory_key, order_quantity,
    returned_units, order_quantity - returned_units AS net_units,
    (net_units * product_price::DECIMAL(38, 2))::VARCHAR::DOUBLE AS net_revenue
FROM netted LEFT JOIN raw_products USING (product_key)
