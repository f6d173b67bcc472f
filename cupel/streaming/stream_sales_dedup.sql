-- The distinct silver sales rows, whenever they were delivered.
SELECT DISTINCT * EXCLUDE (file_year, exported_at) FROM silver_sales
