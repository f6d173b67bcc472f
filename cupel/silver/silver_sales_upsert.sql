-- The latest version of each order line.
SELECT *
FROM keyed_silver_sales
WHERE source_order_number IS NOT NULL AND order_line_item IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY source_order_number, order_line_item
    ORDER BY exported_at DESC, order_quantity DESC NULLS LAST, product_key DESC NULLS LAST,
        customer_key DESC NULLS LAST, territory_key DESC NULLS LAST, order_date DESC NULLS LAST,
        stock_date DESC NULLS LAST, file_year DESC
) = 1
