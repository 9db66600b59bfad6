-- Customers mart rows with a non-positive mean pickup-to-delivery time
-- DuckDB over the raw tables registered as views under their stored names.
SELECT * FROM {customers_mart} AS customers_mart WHERE average_delivery_time_from_collection <= 0
