-- The two raw orders checks
-- DuckDB over the raw tables registered as views under their stored names.
WITH rules AS (
    SELECT 'ecomm.orders' AS table_name, 'id' AS column_name, 'unique' AS check_name,
    (SELECT count(*) FROM (SELECT id FROM orders_us WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'ecomm.orders' AS table_name, 'id' AS column_name, 'not_null' AS check_name,
    (SELECT count(*) FROM orders_us WHERE id IS NULL) AS failures
)
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed
FROM rules
