-- The closed accounts, with the customer and sales rows that each has.
SELECT customer_key, changed_at AS closed_at,
    (SELECT count(*) FROM raw_customers AS c WHERE c.customer_key = e.customer_key) AS customer_rows_removed,
    (SELECT count(*) FROM raw_sales AS s WHERE s.customer_key = e.customer_key) AS sales_rows_detached
FROM silver_customer_events AS e
WHERE is_latest AND is_deleted
