-- Versions of each order with the period in which they were current
-- DuckDB over the raw tables registered as views under their stored names.
SELECT DISTINCT
    o.*,
    o.loaded_at AS valid_from,
    (SELECT min(later.loaded_at) FROM orders_us AS later WHERE later.id = o.id AND later.loaded_at > o.loaded_at) AS valid_to
FROM orders_us AS o
WHERE o.id IS NOT NULL
