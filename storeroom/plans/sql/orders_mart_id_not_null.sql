-- Orders mart rows with a null id
-- DuckDB over the raw tables registered as views under their stored names.
SELECT * FROM {orders_mart} AS orders_mart WHERE order_id IS NULL
