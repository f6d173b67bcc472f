-- The records of the uploaded sales files, read by column name and typed.
SELECT * FROM silver_uploads
