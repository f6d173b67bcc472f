-- Per month, all keyed sales rows beside those that aren't their line's latest version.
WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_number, order_line_item
        ORDER BY exported_at DESC, order_quantity DESC NULLS LAST, product_key DESC NULLS LAST,
            customer_key DESC NULLS LAST, territory_key DESC NULLS LAST, order_date DESC NULLS LAST
    ) > 1 AS is_repeat
    FROM priced_sales
    WHERE order_number IS NOT NULL AND order_line_item IS NOT NULL
)
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS line_count,
    sum(line_revenue)::DOUBLE AS revenue, count(*) FILTER (is_repeat) AS repeated_lines,
    coalesce(sum(line_revenue) FILTER (is_repeat), 0)::DOUBLE AS overstated_revenue
FROM versions
WHERE order_date IS NOT NULL
GROUP BY order_month
