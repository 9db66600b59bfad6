-- Orders and sales per month of ordering and normalized status
-- DuckDB over the raw tables registered as views under their stored names.
WITH latest AS (
    SELECT * FROM {stage_orders} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, total_amount DESC NULLS LAST,
                               created_at DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS sales_month, order_status_normalized,
       count(*) AS count_orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38, 2)) AS total_sales
FROM latest
GROUP BY ALL
