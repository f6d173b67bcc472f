-- The members of each first-order month who ordered in each later month.
WITH members AS (
    SELECT customer_key, order_date,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM members GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_key) AS active_customers, active_customers / cohort_size AS retention
FROM members JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
