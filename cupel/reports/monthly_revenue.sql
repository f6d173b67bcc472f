-- Revenue and profit per month, beside the year to date and earlier months.
WITH months AS (
    SELECT date_trunc('month', order_date) AS start, count(*) AS line_count, sum(line_revenue) AS revenue,
        coalesce(sum(order_quantity::DECIMAL(20, 0) * (product_price - product_cost)), 0) AS profit
    FROM priced_sales
    WHERE order_date IS NOT NULL
    GROUP BY start
)
SELECT year(m.start)::INT AS year, month(m.start)::INT AS month, m.line_count,
    m.revenue::DOUBLE AS revenue, m.profit::DOUBLE AS profit,
    (sum(m.revenue) OVER (PARTITION BY year(m.start) ORDER BY m.start))::DOUBLE AS year_to_date_revenue,
    one.revenue::DOUBLE AS previous_month_revenue, twelve.revenue::DOUBLE AS previous_year_revenue
FROM months AS m
LEFT JOIN months AS one ON one.start + INTERVAL 1 MONTH = m.start
LEFT JOIN months AS twelve ON twelve.start + INTERVAL 12 MONTH = m.start
