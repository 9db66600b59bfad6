-- Repeated customers mart ids, as of 2025-01-15
-- DuckDB over the raw tables registered as views under their stored names.
SELECT customer_id AS unique_field, count(*) AS n_records
FROM {customers_mart} AS customers_mart
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
