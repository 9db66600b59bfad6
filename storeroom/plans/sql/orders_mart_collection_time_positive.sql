-- Orders mart rows with a non-positive pickup-to-delivery time
-- DuckDB over the raw tables registered as views under their stored names.
SELECT * FROM {orders_mart} AS orders_mart WHERE delivery_time_from_collection <= 0
