-- Sales rows per annual folder of their order date.
SELECT 'Sales_' || coalesce(printf('%04d', year(order_date)), 'undated') AS folder,
    count(*) AS row_count,
    coalesce(sum(order_quantity), 0)::BIGINT AS units,
    count(*) FILTER (file_year IS DISTINCT FROM year(order_date)) AS moved_rows
FROM sales
GROUP BY folder
