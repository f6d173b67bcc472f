-- The sales rows that fail a check, as they were given.
SELECT *,
    concat_ws(',',
        CASE WHEN coalesce(order_number, '') = '' OR order_line_item IS NULL THEN 'no_line_key' END,
        CASE WHEN coalesce(order_date, '') NOT IN (SELECT text FROM days) THEN 'bad_order_date' END,
        CASE WHEN stock_date <> '' AND stock_date NOT IN (SELECT text FROM days) THEN 'bad_stock_date' END,
        CASE WHEN order_quantity IS NULL OR order_quantity < 1 THEN 'bad_quantity' END
    ) AS reasons
FROM raw_sales
WHERE reasons <> ''
