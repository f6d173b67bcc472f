-- The products with positive revenue, ranked and classed by cumulative share.
WITH ranked AS (
    SELECT product_key, sum(line_revenue) AS amount,
        row_number() OVER (ORDER BY amount DESC, product_key) AS revenue_rank,
        sum(amount) OVER (ORDER BY amount DESC, product_key) AS so_far,
        sum(amount) OVER () AS overall
    FROM priced_sales
    GROUP BY product_key
    HAVING amount > 0
)
SELECT product_key, amount::DOUBLE AS revenue, revenue_rank, so_far / overall AS cumulative_share,
    CASE WHEN so_far - amount < 0.8 * overall THEN 'A' WHEN so_far - amount < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
