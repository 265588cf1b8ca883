-- Ratios are cut to three places in whole numbers, since DuckDB divides decimals as doubles.
WITH quarters AS (
    SELECT
        department_name,
        date_trunc('quarter', payment_date) AS quarter_start,
        count(DISTINCT employee_id) AS staff_count,
        (sum(amount) * 100)::HUGEINT AS cents
    FROM payroll
    JOIN employees ON employees.id = employee_id
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
    GROUP BY ALL
)
SELECT
    now.department_name,
    now.staff_count,
    (now.cents // 100)::BIGINT AS quarter_total,
    try_cast(
        (now.cents - earlier.cents) * 1000 // nullif(earlier.cents, 0) * 0.001 AS DECIMAL(10, 2)
    ) AS qoq_rate,
    (now.cents // 100 // (3 * now.staff_count))::BIGINT AS avg_monthly_pay,
    try_cast(
        now.cents // 100 * 1000 // nullif(sum(now.cents // 100) OVER (), 0) * 0.001
        AS DECIMAL(10, 2)
    ) AS budget_share
FROM quarters now
ASOF LEFT JOIN quarters earlier
    ON now.department_name = earlier.department_name AND now.quarter_start > earlier.quarter_start
WHERE now.quarter_start = DATE '2026-04-01'
ORDER BY quarter_total DESC, now.department_name
