WITH overrides (id, fixed_salary) AS (
    VALUES (1, 6000), (2, 6000), (3, 7000), (4, 6000), (5, 5500), (6, 5500)
), raised AS (
    SELECT
        person.id AS employee_id,
        (2026 - year(hire_date))::INT AS tenure_years,
        salary AS old_salary,
        try_cast(coalesce(
            fixed_salary, salary::DECIMAL(28, 2) + 200 * least(greatest(tenure_years, 0), 4)
        ) AS DECIMAL(18, 2)) AS new_salary,
        (SELECT count(*) FROM salary_history WHERE employee_id = person.id AND date_to IS NULL)
            AS open_versions,
        new_salary IS NULL
            OR coalesce(abs(bonus_percent), 0) > 999.99
            OR person.id IN (SELECT employee_id FROM salary_history WHERE date_from = '2026-08-15')
            AS invalid
    FROM employees person LEFT JOIN overrides USING (id)
    WHERE dismiss_date IS NULL
)
SELECT
    * EXCLUDE (invalid),
    if(invalid, 'invalid', if(bool_or(invalid) OVER (), 'blocked', 'applied')) AS status
FROM raised
