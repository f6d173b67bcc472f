-- Each upload's header against the eight columns of an order line.
WITH compared AS (
    SELECT *,
        ['order_number', 'order_line_item', 'order_date', 'stock_date',
            'product_key', 'customer_key', 'territory_key', 'order_quantity'] AS expected,
        [name FOR name IN expected IF NOT list_contains(names, name)] AS missing,
        [name FOR name IN names IF NOT list_contains(expected, name)] AS extra
    FROM upload_headers
)
SELECT file_url,
    CASE
        WHEN len(missing) = 8 THEN 'no_header'
        WHEN list_unique(names) < len(names) THEN 'duplicate'
        WHEN len(missing) > 0 THEN 'missing'
        WHEN len(extra) > 0 THEN 'extra'
        WHEN names <> expected THEN 'reordered'
        ELSE 'ok'
    END AS verdict,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns,
    (SELECT count(*) - 1 FROM upload_lines AS l WHERE l.file_url = compared.file_url) AS data_lines
FROM compared
