WITH in_force AS (
    SELECT employee_id, as_of, salary_amount
    FROM (SELECT *, unnest([DATE '2026-02-28', DATE '2026-05-31']) AS as_of FROM salary_history)
    WHERE as_of BETWEEN date_from AND coalesce(date_to, as_of)
    QUALIFY row_number() OVER (PARTITION BY employee_id, as_of ORDER BY date_from DESC, id DESC) = 1
), totals AS (
    SELECT
        department_name,
        least(greatest(2026 - year(hire_date), 0), 4)::INT AS tenure_band,
        count(*) AS people,
        count(*) FILTER (later.salary_amount > earlier.salary_amount) AS raised,
        sum(earlier.salary_amount)::DECIMAL(28, 2) AS salary_before,
        sum(later.salary_amount)::DECIMAL(28, 2) AS salary_after
    FROM in_force earlier
    JOIN in_force later ON later.employee_id = earlier.employee_id AND later.as_of > earlier.as_of
    JOIN employees ON employees.id = earlier.employee_id AND dismiss_date IS NULL
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
    GROUP BY ALL
)
SELECT
    *,
    (
        ((salary_after - salary_before) * 100)::HUGEINT * 100000
        // nullif(salary_before * 100, 0)::HUGEINT * 0.00001
    )::DECIMAL(28, 4) AS growth_rate
FROM totals
