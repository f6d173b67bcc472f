-- Each period in which an open account's tracked values stayed the same.
WITH events AS (
    SELECT *, if(is_deleted, NULL, (full_name, email_address, annual_income, occupation)) AS state
    FROM silver_customer_events
    QUALIFY row_number() OVER (PARTITION BY customer_key, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT *
    FROM events
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_key ORDER BY changed_at NULLS FIRST)
)
SELECT customer_key, (count(state) OVER in_order)::INT AS version_no,
    full_name, email_address, annual_income, occupation,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY customer_key ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
