-- Payment rows without a readable order id
-- DuckDB over the raw tables registered as views under their stored names.
SELECT * FROM payments
WHERE (CASE WHEN json_valid(json_data) THEN json_extract_string(json_data, '$.order_id') END) IS NULL
