-- Each territory's rows per day against the median of the same weekday in the eight weeks before.
WITH counts AS (
    SELECT territory_key, order_date, count(*) AS n FROM sales GROUP BY ALL
),
weeks AS (
    SELECT sales_territory_key AS territory_key, calendar_date, unnest(range(9))::INT AS weeks_back
    FROM raw_territories, (SELECT DISTINCT calendar_date FROM silver_calendar)
    WHERE calendar_date >= (SELECT min(calendar_date) + 56 FROM silver_calendar)
)
SELECT w.territory_key, calendar_date,
    max(coalesce(n, 0)) FILTER (weeks_back = 0) AS line_count,
    median(coalesce(n, 0)) FILTER (weeks_back > 0) AS baseline,
    CASE WHEN line_count > 2 * baseline + 5 THEN 'high' WHEN line_count < baseline / 2 - 5 THEN 'low' ELSE 'normal' END AS flag
FROM weeks AS w
LEFT JOIN counts AS c ON c.territory_key = w.territory_key AND order_date = calendar_date - 7 * weeks_back
GROUP BY w.territory_key, calendar_date
