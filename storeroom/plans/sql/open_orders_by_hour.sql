-- Orders opened and closed per hour, and those open at its end
-- DuckDB over the raw tables registered as views under their stored names.
WITH spans AS (
    SELECT o.order_id, min(ordered_at) AS opened_at,
           least(min(loaded_at) FILTER (WHERE order_status_normalized = 'Canceled'), any_value(delivered_at)) AS closed_at
    FROM {stage_orders} AS o
    LEFT JOIN (SELECT order_id, min(delivered_at) AS delivered_at FROM deliveries WHERE status = 'delivered' GROUP BY order_id) AS d
        ON o.order_id = d.order_id
    WHERE o.order_id IS NOT NULL
    GROUP BY o.order_id
    HAVING opened_at IS NOT NULL AND (closed_at IS NULL OR closed_at > opened_at)
),
opened AS (SELECT date_trunc('hour', opened_at) AS hour, count(*) AS n FROM spans GROUP BY 1),
closed AS (SELECT date_trunc('hour', closed_at) AS hour, count(*) AS n FROM spans WHERE closed_at IS NOT NULL GROUP BY 1),
hours AS (
    SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
    FROM (SELECT hour FROM opened UNION ALL SELECT hour FROM closed)
)
SELECT h.hour, coalesce(o.n, 0) AS opened, coalesce(c.n, 0) AS closed,
       CAST(sum(coalesce(o.n, 0) - coalesce(c.n, 0)) OVER (ORDER BY h.hour) AS BIGINT) AS open_orders
FROM hours AS h LEFT JOIN opened AS o USING (hour) LEFT JOIN closed AS c USING (hour)
