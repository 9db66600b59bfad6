-- Label and row count per raw order status
-- DuckDB over the raw tables registered as views under their stored names.
SELECT status, CASE
            WHEN status ILIKE 'ordered' OR status ILIKE 'order_created' THEN 'Ordered'
            WHEN lower(status) IN ('shipped', 'sent') THEN 'Shipped'
            WHEN lower(status) IN ('pending', 'waiting', 'processing', 'payment_pending') THEN 'Pending'
            WHEN status IN ('canceled', 'cancelled') THEN 'Canceled'
            WHEN status = 'delivered' THEN 'Delivered'
            ELSE 'Unknown'
        END AS order_status_normalized, count(*) AS n_rows
FROM orders_us
GROUP BY status
