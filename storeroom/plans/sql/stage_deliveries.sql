-- Staged deliveries
-- DuckDB over the raw tables registered as views under their stored names.
WITH stg_deliveries AS (
    SELECT *, id AS delivery_id, status AS delivery_status
    FROM deliveries
)
SELECT * FROM stg_deliveries
