-- Orders due by the reporting date and not delivered within seven days
-- DuckDB over the raw tables registered as views under their stored names.
SELECT o.order_id, min(ordered_at) AS ordered_at, min(ordered_at) + INTERVAL 168 HOUR AS due_at, any_value(d.delivered_at) AS delivered_at
FROM {stage_orders} AS o
LEFT JOIN (SELECT order_id, min(delivered_at) AS delivered_at FROM deliveries WHERE status = 'delivered' GROUP BY order_id) AS d
    ON o.order_id = d.order_id
WHERE o.order_id IS NOT NULL
GROUP BY o.order_id
HAVING due_at <= TIMESTAMP '2025-01-15' AND NOT bool_or(order_status_normalized = 'Canceled')
   AND (any_value(d.delivered_at) IS NULL OR any_value(d.delivered_at) > min(ordered_at) + INTERVAL 168 HOUR)
