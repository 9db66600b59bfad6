-- Raw orders with a null id
-- DuckDB over the raw tables registered as views under their stored names.
SELECT * FROM orders_us WHERE id IS NULL
