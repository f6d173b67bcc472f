-- Each changed customer's deciding update; a closure keeps no values.
SELECT customer_key, update_id, changed_at, is_deleted, if(is_deleted, NULL, full_name) AS full_name,
    if(is_deleted, NULL, email_address) AS email_address, if(is_deleted, NULL, annual_income) AS annual_income,
    if(is_deleted, NULL, occupation) AS occupation
FROM silver_customer_events
WHERE is_latest AND update_id IS NOT NULL
