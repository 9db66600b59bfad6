-- Order metrics per customer id, as of 2025-01-15
-- DuckDB over the raw tables registered as views under their stored names.
WITH stg_orders AS (
    SELECT *,
        id AS order_id,
        created_at AS ordered_at,
        status AS order_status,
        CASE
            WHEN status ILIKE 'ordered' OR status ILIKE 'order_created' THEN 'Ordered'
            WHEN lower(status) IN ('shipped', 'sent') THEN 'Shipped'
            WHEN lower(status) IN ('pending', 'waiting', 'processing', 'payment_pending') THEN 'Pending'
            WHEN status IN ('canceled', 'cancelled') THEN 'Canceled'
            WHEN status = 'delivered' THEN 'Delivered'
            ELSE 'Unknown'
        END AS order_status_normalized
    FROM orders_us
),
stg_deliveries AS (
    SELECT *, id AS delivery_id, status AS delivery_status
    FROM deliveries
),
delivered AS (
    SELECT * FROM stg_deliveries WHERE delivery_status = 'delivered'
),
orders_mart AS (
    SELECT
        o.order_id,
        o.customer_id,
        o.ordered_at,
        o.order_status,
        o.total_amount,
        date_diff('minute', o.ordered_at, d.delivered_at) AS delivery_time_from_order,
        date_diff('minute', d.picked_up_at, d.delivered_at) AS delivery_time_from_collection
    FROM stg_orders AS o
    LEFT JOIN delivered AS d ON o.order_id = d.order_id
),
metrics AS (
    SELECT
        customer_id,
        count(*) AS count_orders,
        min(ordered_at) AS first_order_at,
        max(ordered_at) AS most_recent_order_at,
        avg(delivery_time_from_collection)::DOUBLE AS average_delivery_time_from_collection,
        avg(delivery_time_from_order)::DOUBLE AS average_delivery_time_from_order,
        count(*) FILTER (WHERE ordered_at > TIMESTAMP '2024-12-16 00:00:00') AS count_orders_last_30_days,
        count(*) FILTER (WHERE ordered_at > TIMESTAMP '2024-10-17 00:00:00') AS count_orders_last_90_days,
        count(*) FILTER (WHERE ordered_at > TIMESTAMP '2024-01-21 00:00:00') AS count_orders_last_360_days
    FROM orders_mart
    GROUP BY customer_id
)
SELECT * FROM metrics
