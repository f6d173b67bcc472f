-- Each territory and calendar day with the sales of the 28 days that end on it.
WITH grid AS (
    SELECT DISTINCT sales_territory_key AS territory_key, calendar_date
    FROM raw_territories, silver_calendar
    WHERE calendar_date IS NOT NULL
),
aged AS (
    SELECT *, order_date + age AS calendar_date
    FROM (SELECT territory_key, customer_key, order_date, line_revenue, unnest(range(28))::INT AS age FROM priced_sales)
)
SELECT territory_key, calendar_date,
    coalesce(sum(line_revenue) FILTER (age = 0), 0)::DOUBLE AS revenue,
    coalesce(sum(line_revenue) FILTER (age < 7), 0)::DOUBLE AS revenue_7d,
    coalesce(sum(line_revenue), 0)::DOUBLE AS revenue_28d,
    count(DISTINCT customer_key) AS customers_28d
FROM grid LEFT JOIN aged USING (territory_key, calendar_date)
GROUP BY territory_key, calendar_date
