-- Customers with a null email
-- DuckDB over the raw tables registered as views under their stored names.
SELECT * FROM customers WHERE email IS NULL
