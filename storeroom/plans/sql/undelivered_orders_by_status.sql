-- Per raw order status: order rows and those without a successful delivery
-- DuckDB over the raw tables registered as views under their stored names.
WITH delivered_ids AS (
    SELECT DISTINCT order_id FROM deliveries WHERE status = 'delivered' AND order_id IS NOT NULL
)
SELECT
    o.status,
    CASE
        WHEN o.status ILIKE 'ordered' OR o.status ILIKE 'order_created' THEN 'Ordered'
        WHEN lower(o.status) IN ('shipped', 'sent') THEN 'Shipped'
        WHEN lower(o.status) IN ('pending', 'waiting', 'processing', 'payment_pending') THEN 'Pending'
        WHEN o.status IN ('canceled', 'cancelled') THEN 'Canceled'
        WHEN o.status = 'delivered' THEN 'Delivered'
        ELSE 'Unknown'
    END AS order_status_normalized,
    count(*) AS n_order_rows,
    count(*) FILTER (WHERE d.order_id IS NULL) AS n_without_delivery
FROM orders_us AS o
LEFT JOIN delivered_ids AS d ON o.id = d.order_id
GROUP BY o.status
