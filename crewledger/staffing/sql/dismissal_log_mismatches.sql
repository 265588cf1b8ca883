WITH logged AS (
    SELECT employee_id, arg_max(dismiss_date, id) AS logged_date, count(*) AS log_rows
    FROM dismissed_employees
    GROUP BY employee_id
)
SELECT
    coalesce(id, logged.employee_id) AS employee_id,
    CASE
        WHEN id IS NULL THEN 'unknown_employee'
        WHEN logged_date IS NOT NULL AND dismiss_date IS NULL THEN 'not_applied'
        WHEN logged_date IS NULL AND dismiss_date IS NOT NULL THEN 'not_logged'
        WHEN logged_date <> dismiss_date THEN 'date_differs'
    END AS problem,
    dismiss_date AS stored_date,
    logged_date,
    coalesce(log_rows, 0) AS log_rows
FROM employees FULL JOIN logged ON logged.employee_id = id
WHERE problem IS NOT NULL
