WITH latest AS (
    SELECT * FROM dismissed_employees QUALIFY id = max(id) OVER (PARTITION BY employee_id)
)
SELECT
    employees.id AS employee_id,
    employees.dismiss_date AS old_dismiss_date,
    coalesce(latest.dismiss_date, employees.dismiss_date) AS dismiss_date,
    latest.id AS log_id
FROM employees LEFT JOIN latest ON latest.employee_id = employees.id
