-- The exported customer rows that the change feed does away with, and those it brings.
WITH merged AS (
    SELECT * EXCLUDE (update_id, changed_at, is_deleted, is_latest)
    FROM silver_customer_events
    WHERE is_latest AND NOT is_deleted
)
SELECT 'delete' AS change, 1::BIGINT AS times, * FROM (FROM silver_customers EXCEPT FROM merged)
UNION ALL
SELECT 'insert', 1, * FROM (FROM merged EXCEPT FROM silver_customers)
