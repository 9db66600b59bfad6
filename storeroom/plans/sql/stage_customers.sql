-- Staged customers
-- DuckDB over the raw tables registered as views under their stored names.
WITH stg_customers AS (
    SELECT * RENAME (id AS customer_id)
    FROM customers
)
SELECT * FROM stg_customers
