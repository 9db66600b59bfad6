-- Customers who order again, by month of first order
-- DuckDB over the raw tables registered as views under their stored names.
WITH counted AS (
    SELECT o.customer_id, date_trunc('month', o.created_at)::DATE AS month
    FROM orders_us AS o
    JOIN customers AS c ON c.id = o.customer_id
    WHERE o.created_at IS NOT NULL
),
cohorts AS (
    SELECT customer_id, min(month) AS cohort_month FROM counted GROUP BY customer_id
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INTEGER AS months_since_first,
    any_value(cohort_size) AS cohort_size,
    count(DISTINCT customer_id) AS active_customers
FROM counted
JOIN cohorts USING (customer_id)
JOIN sizes USING (cohort_month)
GROUP BY ALL
