-- Staged payments: order id read from the JSON text
-- DuckDB over the raw tables registered as views under their stored names.
SELECT CASE WHEN json_valid(json_data) THEN json_extract_string(json_data, '$.order_id') END AS order_id
FROM payments
