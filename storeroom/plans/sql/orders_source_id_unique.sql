-- Repeated raw order ids
-- DuckDB over the raw tables registered as views under their stored names.
SELECT id AS unique_field, count(*) AS n_records
FROM orders_us
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
