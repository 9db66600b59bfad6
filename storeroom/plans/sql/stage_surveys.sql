-- Staged survey answers
-- DuckDB over the raw tables registered as views under their stored names.
WITH trimmed_surveys AS (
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
)
SELECT * FROM stg_surveys
