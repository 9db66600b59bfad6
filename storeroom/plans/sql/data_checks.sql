-- The ten declared checks, as of 2025-01-15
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
stg_customers AS (
    SELECT * RENAME (id AS customer_id)
    FROM customers
),
trimmed_surveys AS (
    SELECT *, trim(survey_date) AS t
    FROM customer_survey_responses
),
stg_surveys AS (
    SELECT * EXCLUDE (survey_date, t),
        CASE
            WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try_strptime(
                CAST(CAST(split_part(t, '/', 3) AS INTEGER)
                     + CASE WHEN CAST(split_part(t, '/', 3) AS INTEGER) >= 70 THEN 1900 ELSE 2000 END AS VARCHAR)
                || '-' || lpad(split_part(t, '/', 1), 2, '0') || '-' || lpad(split_part(t, '/', 2), 2, '0'),
                '%Y-%m-%d')::DATE
            WHEN regexp_full_match(t, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(
                split_part(t, '/', 3) || '-' || lpad(split_part(t, '/', 1), 2, '0') || '-' || lpad(split_part(t, '/', 2), 2, '0'),
                '%Y-%m-%d')::DATE
            WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(
                split_part(t, '-', 1) || '-' || lpad(split_part(t, '-', 2), 2, '0') || '-' || lpad(split_part(t, '-', 3), 2, '0'),
                '%Y-%m-%d')::DATE
        END AS survey_date
    FROM trimmed_surveys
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
),
customers_mart AS (
    SELECT
        c.*,
        s.satisfaction_score,
        s.survey_date,
        coalesce(m.count_orders, 0) AS count_orders,
        m.first_order_at,
        m.most_recent_order_at,
        m.average_delivery_time_from_collection,
        m.average_delivery_time_from_order,
        m.count_orders_last_30_days,
        m.count_orders_last_90_days,
        m.count_orders_last_360_days
    FROM stg_customers AS c
    LEFT JOIN metrics AS m ON c.customer_id = m.customer_id
    LEFT JOIN stg_surveys AS s ON c.email = s.customer_email
),
rules AS (
    SELECT 'ecomm.orders' AS table_name, 'id' AS column_name, 'unique' AS check_name,
    (SELECT count(*) FROM (SELECT id FROM orders_us WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'ecomm.orders' AS table_name, 'id' AS column_name, 'not_null' AS check_name,
    (SELECT count(*) FROM orders_us WHERE id IS NULL) AS failures
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'unique' AS check_name,
    (SELECT count(*) FROM (SELECT customer_id FROM customers_mart WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name,
    (SELECT count(*) FROM customers_mart WHERE customer_id IS NULL) AS failures
    UNION ALL
    SELECT 'customers' AS table_name, 'average_delivery_time_from_collection' AS column_name, 'greater_than_zero' AS check_name,
    (SELECT count(*) FROM customers_mart WHERE average_delivery_time_from_collection <= 0) AS failures
    UNION ALL
    SELECT 'customers' AS table_name, 'average_delivery_time_from_order' AS column_name, 'greater_than_zero' AS check_name,
    (SELECT count(*) FROM customers_mart WHERE average_delivery_time_from_order <= 0) AS failures
    UNION ALL
    SELECT 'orders' AS table_name, 'order_id' AS column_name, 'unique' AS check_name,
    (SELECT count(*) FROM (SELECT order_id FROM orders_mart WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)) AS failures
    UNION ALL
    SELECT 'orders' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name,
    (SELECT count(*) FROM orders_mart WHERE order_id IS NULL) AS failures
    UNION ALL
    SELECT 'orders' AS table_name, 'delivery_time_from_collection' AS column_name, 'greater_than_zero' AS check_name,
    (SELECT count(*) FROM orders_mart WHERE delivery_time_from_collection <= 0) AS failures
    UNION ALL
    SELECT 'orders' AS table_name, 'delivery_time_from_order' AS column_name, 'greater_than_zero' AS check_name,
    (SELECT count(*) FROM orders_mart WHERE delivery_time_from_order <= 0) AS failures
)
SELECT table_name, column_name, check_name, failures, failures = 0 AS passed
FROM rules
