WITH staff AS (
    SELECT id AS employee_id, position_id, salary
    FROM employees
    WHERE dismiss_date IS NULL AND position_id IS NOT NULL AND salary > 0
), sorted AS (
    SELECT position_id, count(*) AS peers, list(salary::DECIMAL(28, 2) ORDER BY salary) AS salaries
    FROM staff
    GROUP BY ALL
), middles AS (
    SELECT position_id, peers, salaries[(peers + 1) // 2] + salaries[peers // 2 + 1] AS doubled
    FROM sorted
)
SELECT
    staff.*,
    peers,
    (doubled * 0.5)::DECIMAL(19, 3) AS median_salary,
    ((salary::DECIMAL(28, 2) * 200)::HUGEINT * 100000 // (doubled * 100)::HUGEINT * 0.00001)
        ::DECIMAL(28, 4) AS pay_ratio,
    rank() OVER (PARTITION BY position_id ORDER BY salary) - 1 AS peers_below
FROM staff JOIN middles USING (position_id)
