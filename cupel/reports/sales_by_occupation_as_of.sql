-- Sales by the customer's last state before the order day began.
WITH stated AS (
    SELECT order_date, line_revenue, is_deleted, occupation
    FROM (SELECT *, row_number() OVER () AS line FROM priced_sales WHERE order_date IS NOT NULL) AS s
    LEFT JOIN customer_events AS e
        ON e.customer_key = s.customer_key AND coalesce(changed_at, '-infinity') < order_date::TIMESTAMP
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT year(order_date)::INT AS order_year,
    CASE WHEN is_deleted IS NULL THEN 'unknown' WHEN is_deleted THEN 'closed' ELSE 'open' END AS account_state,
    CASE WHEN NOT is_deleted THEN occupation END AS occupation,
    count(*) AS line_count, sum(line_revenue)::DOUBLE AS revenue
FROM stated
GROUP BY ALL
