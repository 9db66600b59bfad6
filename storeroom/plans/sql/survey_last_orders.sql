-- Survey answers with the customer's last earlier order
-- DuckDB over the raw tables registered as views under their stored names.
WITH answers AS (
    SELECT row_number() OVER () AS answer, c.id AS customer_id, s.satisfaction_score, s.survey_date
    FROM {stage_surveys} AS s
    JOIN customers AS c ON c.email = s.customer_email
),
placed AS (
    SELECT customer_id, order_id, ordered_at, min(delivery_time_from_order) AS delivery_time_from_order
    FROM {orders_mart} AS m
    WHERE order_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
)
SELECT a.customer_id, satisfaction_score, survey_date, order_id, ordered_at, delivery_time_from_order
FROM answers AS a
LEFT JOIN placed AS p ON p.customer_id = a.customer_id AND p.ordered_at < a.survey_date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY answer ORDER BY ordered_at DESC NULLS LAST, order_id DESC NULLS LAST) = 1
