-- The days from order to export, per order month.
WITH lags AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month, (exported_at::DATE - order_date)::INT AS lag
    FROM sales
    WHERE order_date IS NOT NULL
)
SELECT order_month, count(*) AS row_count, count(*) FILTER (lag > 0) AS late_rows,
    count(*) FILTER (lag > 30) AS very_late_rows, count(*) FILTER (file_year <> year(order_date)) AS other_file_rows,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS p99_lag_days, max(lag) AS max_lag_days
FROM lags
GROUP BY order_month
