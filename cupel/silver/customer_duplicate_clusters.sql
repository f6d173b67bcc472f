-- Each account with all accounts that shared addresses and cards lead to.
WITH RECURSIVE held AS (
    SELECT customer_key, kind,
        translate(trim(given, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS value
    FROM (SELECT customer_key, unnest([1, 2]) AS kind, unnest([email_address, loyalty_card]) AS given FROM raw_customers)
    WHERE value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
),
links AS (
    SELECT a.customer_key AS one, b.customer_key AS other FROM held AS a JOIN held AS b USING (kind, value)
),
reach (customer_key, reached) AS (
    SELECT customer_key, customer_key FROM raw_customers
    UNION SELECT customer_key, other FROM reach JOIN links ON one = reached
)
SELECT customer_key, min(reached) AS cluster_key, count(*) AS cluster_size
FROM reach
GROUP BY customer_key
