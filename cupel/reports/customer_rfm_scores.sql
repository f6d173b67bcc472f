-- Each buyer's scores, from the number of buyers who are strictly worse.
WITH buyers AS (
    SELECT customer_key, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
        count(DISTINCT order_date) AS order_days, sum(line_revenue) AS spend, count(*) OVER () AS n
    FROM priced_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_key
)
SELECT customer_key, recency_days, order_days, spend::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_days) - 1) // n)::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS m_score
FROM buyers
