-- The customers whose state at the start of 2024 isn't that at the start of 2023.
WITH states AS (
    SELECT *
    FROM (SELECT *, unnest([2023, 2024]) AS year FROM customer_events)
    WHERE changed_at IS NULL OR year(changed_at) < year
    QUALIFY row_number() OVER (PARTITION BY customer_key, year ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
        AND NOT is_deleted
)
SELECT customer_key,
    CASE WHEN a.year IS NULL THEN 'added' WHEN b.year IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN concat_ws(',',
        CASE WHEN a.prefix IS DISTINCT FROM b.prefix THEN 'prefix' END,
        CASE WHEN a.first_name IS DISTINCT FROM b.first_name THEN 'first_name' END,
        CASE WHEN a.last_name IS DISTINCT FROM b.last_name THEN 'last_name' END,
        CASE WHEN a.birth_date IS DISTINCT FROM b.birth_date THEN 'birth_date' END,
        CASE WHEN a.email_address IS DISTINCT FROM b.email_address THEN 'email_address' END,
        CASE WHEN a.loyalty_card IS DISTINCT FROM b.loyalty_card THEN 'loyalty_card' END,
        CASE WHEN a.annual_income IS DISTINCT FROM b.annual_income THEN 'annual_income' END,
        CASE WHEN a.occupation IS DISTINCT FROM b.occupation THEN 'occupation' END,
        CASE WHEN a.remarks IS DISTINCT FROM b.remarks THEN 'remarks' END
    ) END AS changed_columns
FROM (SELECT * FROM states WHERE year = 2023) AS a
FULL JOIN (SELECT * FROM states WHERE year = 2024) AS b USING (customer_key)
WHERE changed_columns IS DISTINCT FROM ''
