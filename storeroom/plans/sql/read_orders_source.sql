-- ecomm.orders, read as stored
-- DuckDB over the raw tables registered as views under their stored names.
SELECT * FROM orders_us
