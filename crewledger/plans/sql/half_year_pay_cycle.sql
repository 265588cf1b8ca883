WITH overrides (id, fixed_salary) AS (
    VALUES (1, 6000), (2, 6000), (3, 7000), (4, 6000), (5, 5500), (6, 5500)
), reviewed AS (
    SELECT * REPLACE (
        if(
            position_id = 202 AND hire_date BETWEEN DATE '2024-06-01' AND DATE '2025-01-01'
                OR position_id = 203 AND hire_date BETWEEN DATE '2023-03-01' AND DATE '2024-03-01',
            DATE '2026-03-15',
            dismiss_date
        ) AS dismiss_date,
        if(position_id = 203 AND year(hire_date) < 2024, 202, position_id) AS position_id,
        if(position_id = 203 AND year(hire_date) < 2024, 4000, salary) AS salary
    )
    FROM employees
), proposed AS (
    SELECT
        reviewed.*,
        try_cast(coalesce(
            fixed_salary,
            salary::DECIMAL(28, 2) + 200 * least(greatest(2026 - year(hire_date), 0), 4)
        ) AS DECIMAL(18, 2)) AS offer
    FROM reviewed LEFT JOIN overrides USING (id)
), raised AS (
    SELECT
        *,
        if(
            dismiss_date IS NOT NULL OR bool_or(dismiss_date IS NULL AND offer IS NULL) OVER (),
            salary,
            offer
        ) AS new_salary
    FROM proposed
), due AS (
    SELECT
        id,
        bonus_percent,
        if(month(pay_date) <= 4, 1, 2) AS half,
        if(half = 1, salary, new_salary) AS base
    FROM (SELECT *, make_date(2026, unnest(generate_series(1, 7)), 5) AS pay_date FROM raised)
    WHERE pay_date BETWEEN hire_date AND coalesce(dismiss_date, pay_date)
), runs AS (
    SELECT id, half, 'salary' AS run, base AS amount FROM due
    UNION ALL
    SELECT
        id, half, 'bonus', try_cast(base::DECIMAL(38, 2) * bonus_percent * 0.01 AS DECIMAL(18, 2))
    FROM due
    UNION ALL
    SELECT 3, 1, 'award', 3000
), paid AS (
    SELECT * FROM runs QUALIFY min(coalesce(amount, 0)) OVER (PARTITION BY half, run) > 0
)
SELECT
    id AS employee_id,
    position_id,
    new_salary AS salary,
    dismiss_date,
    coalesce(sum(amount) FILTER (half = 1), 0)::DECIMAL(28, 2) AS first_paid,
    coalesce(sum(amount) FILTER (half = 2), 0)::DECIMAL(28, 2) AS second_paid
FROM raised LEFT JOIN paid USING (id)
GROUP BY id, position_id, new_salary, dismiss_date
