WITH screened AS (
    SELECT DISTINCT
        id,
        email,
        CASE
            WHEN first_name IS NULL OR last_name IS NULL OR hire_date IS NULL THEN 'missing'
            WHEN greatest(length(first_name), length(last_name), length(middle_name)) > 50
                OR length(email) > 100 THEN 'too_long'
            WHEN position_id IS NOT NULL AND position_id NOT IN (SELECT id FROM positions)
                THEN 'unknown_position'
            WHEN manager_id IS NOT NULL AND manager_id NOT IN (SELECT id FROM employees)
                THEN 'unknown_manager'
        END AS fault
    FROM hire_requests
), judged AS (
    SELECT
        id AS request_id,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN EXISTS (FROM employees WHERE employees.email IS NOT DISTINCT FROM screened.email)
                OR id > min(id) OVER (PARTITION BY email, fault) THEN 'email_taken'
            ELSE 'hired'
        END AS verdict
    FROM screened
)
SELECT
    *,
    if(verdict = 'hired', row_number() OVER (PARTITION BY verdict ORDER BY request_id), NULL)
        + (SELECT coalesce(max(id), 0) FROM employees) AS employee_id
FROM judged
