-- Units that came back, per product subcategory.
WITH returned AS (
    SELECT product_key, sum(return_quantity) AS units
    FROM gold.returns
    GROUP BY product_key
)
SELECT s.subcategory_name, sum(r.units) AS returned_units
FROM returned AS r
JOIN gold.products AS p ON p.product_key = r.product_key
JOIN gold.subcat AS s ON s.product_subcategory_key = p.product_subcategory_key
GROUP BY s.subcategory_name
