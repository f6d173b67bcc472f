-- Each customer's orders in sequence.
WITH orders AS (
    SELECT customer_key, order_number, min(order_date) AS order_date, sum(line_revenue) AS amount
    FROM priced_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND order_number IS NOT NULL
    GROUP BY customer_key, order_number
)
SELECT customer_key, order_number, order_date, amount::DOUBLE AS revenue, row_number() OVER in_order AS order_no,
    (order_date - lag(order_date) OVER in_order)::INT AS days_since_previous,
    (sum(amount) OVER in_order)::DOUBLE AS running_revenue
FROM orders
WINDOW in_order AS (PARTITION BY customer_key ORDER BY order_date, order_number)
