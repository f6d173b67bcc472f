-- Terms that the jobs' statements share: readable dates, silver rows, priced sales and parsed uploads.
WITH upload_texts AS (
    SELECT *,
        line_no = min(line_no) OVER (PARTITION BY file_url) AS is_first,
        if(is_first AND starts_with(line_text, chr(65279)), line_text[2:], line_text) AS text
    FROM upload_lines
),
upload_fields AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, '(?s)("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ',', '(?s)("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields
    FROM upload_texts
),
upload_headers AS (
    SELECT file_url, text AS header,
        if(text = '' OR fields IS NULL, [], fields) AS written_names,
        [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR name IN written_names] AS names,
        list_contains(names, 'order_number') AS is_sales_file
    FROM upload_fields
    WHERE is_first
),
upload_judged AS (
    SELECT *,
        CASE
            WHEN is_first THEN NULL
            WHEN text = '' THEN 'empty'
            WHEN text = header THEN 'repeated_header'
            WHEN fields IS NULL THEN 'broken_quoting'
            WHEN len(fields) <> len(names) THEN 'field_count'
        END AS fault,
        NOT is_first AND fault IS NULL AS is_record
    FROM upload_fields JOIN upload_headers USING (file_url)
),
upload_entries AS (
    SELECT p_rel_url, p_sink_folder, p_sink_file, count(*) AS copies,
        CASE
            WHEN '' IN (coalesce(p_rel_url, ''), coalesce(p_sink_folder, ''), coalesce(p_sink_file, '')) THEN 'blank_field'
            WHEN NOT regexp_full_match(p_sink_folder, '[A-Za-z0-9][A-Za-z0-9_.-]{0,199}')
                OR NOT regexp_full_match(p_sink_file, '[A-Za-z0-9][A-Za-z0-9_.-]{0,199}') THEN 'unsafe_name'
            WHEN count(*) OVER (PARTITION BY p_sink_folder, p_sink_file) > 1 THEN 'sink_clash'
            WHEN p_rel_url NOT IN (SELECT file_url FROM upload_lines) THEN 'missing_source'
            ELSE 'ok'
        END AS verdict
    FROM upload_manifest
    GROUP BY p_rel_url, p_sink_folder, p_sink_file
),
date_texts (text) AS (
    SELECT unnest([order_date, stock_date]) FROM raw_sales
    UNION SELECT return_date FROM raw_returns
    UNION SELECT birth_date FROM raw_customers
    UNION SELECT birth_date FROM customer_updates
    UNION SELECT calendar_date FROM raw_calendar
    UNION SELECT unnest(regexp_extract_all(line_text, '[0-9/-]{8,}')) FROM upload_lines
),
days AS (
    SELECT text,
        CASE
            WHEN regexp_full_match(text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(text, '%m/%d/%Y')
            WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(text, '%Y-%m-%d')
        END::DATE AS day
    FROM date_texts
    WHERE year(day) >= 1
),
sales AS (
    SELECT s.* REPLACE (nullif(order_number, '') AS order_number, o.day AS order_date, k.day AS stock_date)
    FROM raw_sales AS s
    LEFT JOIN days AS o ON o.text = s.order_date
    LEFT JOIN days AS k ON k.text = s.stock_date
),
priced_sales AS (
    SELECT s.*, p.product_price, p.product_cost, p.product_subcategory_key,
        coalesce(s.order_quantity::DECIMAL(20, 0) * p.product_price, 0) AS line_revenue
    FROM sales AS s LEFT JOIN raw_products AS p USING (product_key)
),
keyed_silver_sales AS (
    SELECT order_number AS source_order_number,
        * REPLACE (replace(order_number, 'S', 'T') AS order_number, stock_date::TIMESTAMP AS stock_date),
        order_line_item::BIGINT * order_quantity AS multiply
    FROM sales
),
silver_sales AS (
    SELECT * EXCLUDE (source_order_number) FROM keyed_silver_sales
),
upload_records AS (
    SELECT file_url, line_no, names, fields,
        [if(regexp_full_match(field, '-?[0-9]+'), field, NULL) FOR field IN fields] AS integers
    FROM upload_judged
    WHERE is_sales_file AND is_record
),
silver_uploads AS (
    SELECT file_url, line_no,
        replace(nullif(fields[list_position(names, 'order_number')], ''), 'S', 'T') AS order_number,
        try_cast(integers[list_position(names, 'order_line_item')] AS INT) AS order_line_item,
        o.day AS order_date,
        k.day::TIMESTAMP AS stock_date,
        try_cast(integers[list_position(names, 'product_key')] AS BIGINT) AS product_key,
        try_cast(integers[list_position(names, 'customer_key')] AS BIGINT) AS customer_key,
        try_cast(integers[list_position(names, 'territory_key')] AS BIGINT) AS territory_key,
        try_cast(integers[list_position(names, 'order_quantity')] AS INT) AS order_quantity,
        order_line_item::BIGINT * order_quantity AS multiply
    FROM upload_records
    LEFT JOIN days AS o ON o.text = fields[list_position(names, 'order_date')]
    LEFT JOIN days AS k ON k.text = fields[list_position(names, 'stock_date')]
),
silver_returns AS (
    SELECT r.* REPLACE (
        day AS return_date, nullif(order_number, '') AS order_number, nullif(return_note, '') AS return_note
    )
    FROM raw_returns AS r LEFT JOIN days ON text = return_date
),
silver_calendar AS (
    SELECT day AS calendar_date, month(day)::INT AS month, year(day)::INT AS year
    FROM raw_calendar LEFT JOIN days ON text = calendar_date
),
silver_products AS (
    SELECT * REPLACE (
        string_split(nullif(product_sku, ''), '-')[1] AS product_sku,
        string_split(nullif(product_name, ''), ' ')[1] AS product_name,
        nullif(product_description, '') AS product_description,
        nullif(product_color, '') AS product_color
    )
    FROM raw_products
),
silver_subcategories AS (
    SELECT * REPLACE (nullif(subcategory_name, '') AS subcategory_name) FROM raw_subcategories
),
silver_territories AS (
    SELECT sales_territory_key, nullif(region, '') AS region, nullif(country, '') AS country,
        nullif(continent, '') AS continent
    FROM raw_territories
),
customer_events AS (
    SELECT NULL::BIGINT AS update_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, * FROM raw_customers
    UNION SELECT * FROM customer_updates
),
silver_customer_events AS (
    SELECT e.* REPLACE (
            nullif(prefix, '') AS prefix, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
            day AS birth_date, nullif(email_address, '') AS email_address, nullif(loyalty_card, '') AS loyalty_card,
            nullif(occupation, '') AS occupation, nullif(remarks, '') AS remarks
        ),
        concat_ws(' ', nullif(e.prefix, ''), nullif(e.first_name, ''), nullif(e.last_name, '')) AS full_name,
        row_number() OVER (PARTITION BY customer_key ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1 AS is_latest
    FROM customer_events AS e LEFT JOIN days ON text = birth_date
),
silver_customers AS (
    SELECT * EXCLUDE (update_id, changed_at, is_deleted, is_latest) FROM silver_customer_events WHERE update_id IS NULL
)
