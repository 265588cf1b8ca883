WITH overrides (id, fixed_salary) AS (
    VALUES (1, 6000), (2, 6000), (3, 7000), (4, 6000), (5, 5500), (6, 5500)
)
SELECT
    id AS employee_id,
    salary AS old_salary,
    try_cast(coalesce(
        fixed_salary, salary::DECIMAL(28, 2) + 200 * least(greatest(2026 - year(hire_date), 0), 4)
    ) AS DECIMAL(18, 2)) AS new_salary,
    CASE
        WHEN new_salary IS NULL THEN 'no_salary'
        WHEN abs(bonus_percent) > 999.99 THEN 'bonus_too_large'
        WHEN changed_today THEN 'changed_today'
        WHEN new_salary < salary THEN 'lowered'
    END AS problem
FROM employees
LEFT JOIN overrides USING (id)
LEFT JOIN (
    SELECT DISTINCT employee_id AS id, true AS changed_today
    FROM salary_history
    WHERE date_from = '2026-08-15'
) USING (id)
WHERE dismiss_date IS NULL AND problem IS NOT NULL
