WITH cohorts (cohort, position_id, hired_from, hired_to, reason_id) AS (
    VALUES
        (1, 202, DATE '2024-06-01', DATE '2025-01-01', 4),
        (2, 203, DATE '2023-03-01', DATE '2024-03-01', 3)
)
SELECT
    (SELECT coalesce(max(id), 0) FROM dismissed_employees)
        + row_number() OVER (ORDER BY cohort, employees.id) AS id,
    employees.id AS employee_id,
    DATE '2026-03-15' AS dismiss_date,
    TIMESTAMP '2026-08-15 09:00:00' AS operation_date,
    reason_id::BIGINT AS dismissal_reason_id,
    employees.dismiss_date AS previous_dismiss_date
FROM employees JOIN cohorts USING (position_id)
WHERE hire_date BETWEEN hired_from AND hired_to
