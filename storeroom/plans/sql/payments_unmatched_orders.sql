-- Payment rows whose readable order id names no order
-- DuckDB over the raw tables registered as views under their stored names.
WITH named AS (
    SELECT *, CASE WHEN json_valid(json_data) THEN json_extract_string(json_data, '$.order_id') END AS order_id
    FROM payments
)
SELECT * FROM named
WHERE order_id IS NOT NULL
  AND order_id NOT IN (SELECT CAST(id AS VARCHAR) FROM orders_us WHERE id IS NOT NULL)
