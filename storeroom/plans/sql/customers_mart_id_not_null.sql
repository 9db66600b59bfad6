-- Customers mart rows with a null id, as of 2025-01-15
-- DuckDB over the raw tables registered as views under their stored names.
SELECT * FROM {customers_mart} AS customers_mart WHERE customer_id IS NULL
