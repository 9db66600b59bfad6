-- The person behind each customer account
-- DuckDB over the raw tables registered as views under their stored names.
WITH RECURSIVE accounts AS (
    SELECT id, nullif(lower(trim(email, ' ')), '') AS email,
           nullif(lower(trim(first_name, ' ')), '') AS first_name, nullif(lower(trim(last_name, ' ')), '') AS last_name
    FROM customers
),
links AS (
    SELECT a.id AS one, b.id AS other FROM accounts AS a JOIN accounts AS b ON a.email = b.email
    UNION
    SELECT a.id, b.id FROM accounts AS a JOIN accounts AS b
        ON a.first_name = b.first_name AND a.last_name = b.last_name AND damerau_levenshtein(a.email, b.email) = 1
),
reached AS (
    SELECT id AS one, id AS other FROM accounts
    UNION
    SELECT r.one, l.other FROM reached AS r JOIN links AS l ON l.one = r.other
)
SELECT one AS customer_id, min(other) AS person_id, count(*) AS count_accounts FROM reached GROUP BY one
