-- The sales rows with a gap that all other rows of their order fill alike.
WITH agreed AS (
    SELECT source_order_number,
        if(count(DISTINCT order_date) = 1, min(order_date), NULL) AS agreed_date,
        if(count(DISTINCT customer_key) = 1, min(customer_key), NULL) AS agreed_customer,
        if(count(DISTINCT territory_key) = 1, min(territory_key), NULL) AS agreed_territory
    FROM keyed_silver_sales
    GROUP BY source_order_number
)
SELECT s.* EXCLUDE (source_order_number) REPLACE (
        coalesce(s.order_date, agreed_date) AS order_date,
        coalesce(s.customer_key, agreed_customer) AS customer_key,
        coalesce(s.territory_key, agreed_territory) AS territory_key
    ),
    concat_ws(',',
        CASE WHEN s.order_date IS NULL AND agreed_date IS NOT NULL THEN 'order_date' END,
        CASE WHEN s.customer_key IS NULL AND agreed_customer IS NOT NULL THEN 'customer_key' END,
        CASE WHEN s.territory_key IS NULL AND agreed_territory IS NOT NULL THEN 'territory_key' END
    ) AS repaired_columns
FROM keyed_silver_sales AS s JOIN agreed USING (source_order_number)
WHERE repaired_columns <> ''
