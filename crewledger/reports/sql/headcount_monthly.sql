WITH person_months AS (
    SELECT
        department_name,
        hire_date,
        dismiss_date,
        unnest(generate_series(DATE '2022-01-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM employees
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
    WHERE dismiss_date IS NULL OR dismiss_date >= hire_date
)
SELECT
    department_name,
    month_start,
    count(*) FILTER (hire_date < month_start AND coalesce(dismiss_date >= month_start, true))
        AS opening_count,
    count(*) FILTER (date_trunc('month', hire_date) = month_start) AS hires,
    count(*) FILTER (date_trunc('month', dismiss_date) = month_start) AS leavers,
    opening_count + hires - leavers AS closing_count,
    (leavers * 100000 // nullif(opening_count + hires, 0) * 0.00001)::DECIMAL(10, 4)
        AS turnover_rate
FROM person_months
GROUP BY department_name, month_start
