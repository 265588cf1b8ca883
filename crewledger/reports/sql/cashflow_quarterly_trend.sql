WITH paid AS (
    SELECT
        department_name,
        date_trunc('quarter', payment_date)::DATE AS quarter_start,
        count(DISTINCT employee_id) AS staff_count,
        sum(amount) AS amount
    FROM payroll
    JOIN employees ON employees.id = employee_id
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
    GROUP BY ALL
), calendar AS (
    SELECT
        department_name,
        unnest(generate_series(min(quarter_start), max(quarter_start), INTERVAL 3 MONTH))::DATE
            AS quarter_start
    FROM paid
    GROUP BY department_name
), filled AS (
    SELECT *, (coalesce(amount, 0) * 100)::HUGEINT AS cents
    FROM calendar LEFT JOIN paid USING (department_name, quarter_start)
), compared AS (
    SELECT
        *,
        nullif(lag(cents, 1) OVER in_time, 0) AS last_quarter,
        nullif(lag(cents, 4) OVER in_time, 0) AS last_year,
        nullif(sum(cents) OVER (PARTITION BY quarter_start), 0) AS budget
    FROM filled
    WINDOW in_time AS (PARTITION BY department_name ORDER BY quarter_start)
)
SELECT
    department_name,
    quarter_start,
    coalesce(staff_count, 0) AS staff_count,
    coalesce(amount, 0)::DECIMAL(28, 2) AS total_amount,
    ((cents - last_quarter) * 100000 // last_quarter * 0.00001)::DECIMAL(28, 4) AS qoq_rate,
    ((cents - last_year) * 100000 // last_year * 0.00001)::DECIMAL(28, 4) AS yoy_rate,
    (cents * 100000 // budget * 0.00001)::DECIMAL(28, 4) AS budget_share
FROM compared
