-- The latest state of each account that is open.
SELECT * EXCLUDE (update_id, changed_at, is_deleted, is_latest), changed_at AS last_changed_at
FROM silver_customer_events
WHERE is_latest AND NOT is_deleted
