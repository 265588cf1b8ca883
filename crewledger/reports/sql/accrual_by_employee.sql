-- Ratios are cut to three places in whole numbers, since DuckDB divides decimals as doubles.
WITH payments AS (
    SELECT
        employee_id,
        amount,
        payment_date BETWEEN DATE '2026-05-01' AND DATE '2026-07-31' AS is_current,
        payment_date BETWEEN DATE '2026-02-01' AND DATE '2026-04-30' AS is_previous
    FROM payroll
), totals AS (
    SELECT
        employee_id,
        (100 * sum(amount) FILTER (is_current))::HUGEINT AS cents,
        (100 * coalesce(
            sum(amount) FILTER (is_previous), sum(amount) FILTER (NOT is_current)
        ))::HUGEINT AS earlier
    FROM payments
    GROUP BY ALL
)
SELECT
    employee_id,
    concat(last_name, ' ', first_name, ' ', middle_name) AS full_name,
    department_name,
    position_name,
    (2026 - year(hire_date))::INT AS seniority_years,
    (cents // 100)::BIGINT AS quarter_total,
    try_cast((cents - earlier) * 1000 // nullif(earlier, 0) * 0.001 AS DECIMAL(10, 2)) AS qoq_rate,
    ['Топ-25% (Лидеры)', 'Выше среднего', 'Ниже среднего', 'Бюджетная группа'][
        ntile(4) OVER (ORDER BY cents // 100 DESC, employee_id)
    ] AS salary_segment,
    (cents // 100 * 1000 // sum(cents // 100) OVER (PARTITION BY department_name) * 0.001)
        ::DECIMAL(10, 2) AS dept_budget_share
FROM totals
JOIN employees ON employees.id = employee_id
LEFT JOIN positions ON positions.id = position_id
LEFT JOIN departments ON departments.id = department_id
WHERE cents >= 100
ORDER BY department_name NULLS FIRST, quarter_total DESC, employee_id
