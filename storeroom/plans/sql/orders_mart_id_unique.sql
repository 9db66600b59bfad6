-- Repeated orders mart ids
-- DuckDB over the raw tables registered as views under their stored names.
SELECT order_id AS unique_field, count(*) AS n_records
FROM {orders_mart} AS orders_mart
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
