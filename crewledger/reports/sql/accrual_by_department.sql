-- Ratios are cut to three places in whole numbers, since DuckDB divides decimals as doubles.
WITH payments AS (
    SELECT
        department_name,
        employee_id,
        amount,
        payment_date BETWEEN DATE '2026-05-01' AND DATE '2026-07-31' AS is_current,
        payment_date BETWEEN DATE '2026-02-01' AND DATE '2026-04-30' AS is_previous
    FROM payroll
    JOIN employees ON employees.id = employee_id
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
), totals AS (
    SELECT
        department_name,
        count(DISTINCT employee_id) FILTER (is_current) AS staff_count,
        (100 * sum(amount) FILTER (is_current))::HUGEINT AS cents,
        (100 * coalesce(
            sum(amount) FILTER (is_previous), sum(amount) FILTER (NOT is_current)
        ))::HUGEINT AS earlier
    FROM payments
    GROUP BY ALL
)
SELECT
    department_name,
    staff_count,
    (cents // 100)::BIGINT AS quarter_total,
    try_cast((cents - earlier) * 1000 // nullif(earlier, 0) * 0.001 AS DECIMAL(10, 2)) AS qoq_rate,
    (cents // 100 // (3 * staff_count))::BIGINT AS avg_monthly_pay,
    try_cast(cents // 100 * 1000 // nullif(sum(cents // 100) OVER (), 0) * 0.001 AS DECIMAL(10, 2))
        AS budget_share
FROM totals
WHERE staff_count > 0
ORDER BY quarter_total DESC, department_name
