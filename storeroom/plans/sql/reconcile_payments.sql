-- Order totals against successful payments
-- DuckDB over the raw tables registered as views under their stored names.
WITH totals AS (
    SELECT id AS order_id, max(total_amount) AS total_amount
    FROM orders_us AS o
    WHERE loaded_at = (SELECT max(loaded_at) FROM orders_us AS l WHERE l.id = o.id)
    GROUP BY id
),
valid AS (
    SELECT DISTINCT * FROM payments WHERE json_valid(json_data)
),
paid AS (
    SELECT
        json_extract_string(json_data, '$.order_id') AS order_text,
        count(*) AS n_payments,
        sum(TRY_CAST(json_extract_string(json_data, '$.amount') AS DECIMAL(20, 0)))
            FILTER (json_extract_string(json_data, '$.status') = 'succeeded') AS cents
    FROM valid
    GROUP BY order_text
),
amounts AS (
    SELECT
        order_id,
        total_amount,
        coalesce(n_payments, 0) AS n_payments,
        (coalesce(cents, 0)::DECIMAL(20, 0) * 0.01)::DECIMAL(38, 2) AS paid_amount
    FROM totals
    LEFT JOIN paid ON order_text = order_id::VARCHAR
)
SELECT *, total_amount - paid_amount AS balance FROM amounts
