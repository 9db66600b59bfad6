-- Survey addresses and the customers they belong to, one typing error allowed
-- DuckDB over the raw tables registered as views under their stored names.
WITH known AS (SELECT id, lower(trim(email, ' ')) AS email FROM customers WHERE trim(email, ' ') <> ''),
typed AS (
    SELECT DISTINCT customer_email, lower(trim(customer_email, ' ')) AS email
    FROM customer_survey_responses WHERE trim(customer_email, ' ') <> ''
),
addresses AS (SELECT DISTINCT email FROM known),
near AS (
    SELECT t.email, min(a.email) AS meant
    FROM (SELECT DISTINCT email FROM typed WHERE email NOT IN (FROM addresses)) AS t
    JOIN addresses AS a ON abs(length(t.email) - length(a.email)) <= 1 AND damerau_levenshtein(t.email, a.email) = 1
    GROUP BY t.email HAVING count(*) = 1
)
SELECT customer_email, id AS customer_id, CAST(0 AS INTEGER) AS typing_errors FROM typed JOIN known USING (email)
UNION ALL
SELECT customer_email, id, 1 FROM typed JOIN near USING (email) JOIN known ON known.email = near.meant
