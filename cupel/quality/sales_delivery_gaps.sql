-- Each territory's days with an export, the last of them and the longest pause between two.
WITH exports AS (
    SELECT *, day - lag(day) OVER (PARTITION BY territory_key ORDER BY day) - 1 AS gap
    FROM (SELECT DISTINCT territory_key, exported_at::DATE AS day FROM raw_sales)
)
SELECT sales_territory_key AS territory_key, count(day) AS export_days, max(day) AS last_export_day,
    (max(max(day)) OVER () - max(day))::INT AS days_behind, max(gap)::INT AS longest_gap_days
FROM raw_territories LEFT JOIN exports ON exports.territory_key = sales_territory_key
GROUP BY sales_territory_key
