WITH overrides (id, fixed_salary) AS (
    VALUES (1, 6000), (2, 6000), (3, 7000), (4, 6000), (5, 5500), (6, 5500)
), offers AS (
    SELECT
        department_name,
        salary::DECIMAL(28, 2) AS salary,
        try_cast(coalesce(
            fixed_salary,
            salary::DECIMAL(28, 2) + 200 * least(greatest(2026 - year(hire_date), 0), 4)
        ) AS DECIMAL(18, 2)) AS offer,
        abs(bonus_percent) > 999.99 OR employees.id IN (
            SELECT employee_id FROM salary_history WHERE date_from = '2026-08-15'
        ) AS unrecordable
    FROM employees
    LEFT JOIN overrides USING (id)
    LEFT JOIN positions ON positions.id = position_id
    LEFT JOIN departments ON departments.id = department_id
    WHERE dismiss_date IS NULL
), totals AS (
    SELECT
        department_name,
        count(*) AS people,
        count(*) FILTER (offer > salary) AS raised,
        count(*) FILTER (offer < salary) AS lowered,
        count(*) FILTER (offer IS NULL OR unrecordable) AS blockers,
        coalesce(sum(salary), 0)::DECIMAL(28, 2) AS salary_before,
        coalesce(sum(offer), 0)::DECIMAL(28, 2) AS salary_after
    FROM offers
    GROUP BY ALL
)
SELECT
    *,
    (
        ((salary_after - salary_before) * 100)::HUGEINT * 100000
        // nullif(salary_before * 100, 0)::HUGEINT * 0.00001
    )::DECIMAL(28, 4) AS growth_rate
FROM totals
