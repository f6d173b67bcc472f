-- Accounts per occupation, and how many of them ever bought.
SELECT c.occupation, count(*) AS accounts, count(b.customer_key) AS buyers
FROM gold.customers AS c
LEFT JOIN (SELECT DISTINCT customer_key FROM gold.sales) AS b ON b.customer_key = c.customer_key
GROUP BY c.occupation
