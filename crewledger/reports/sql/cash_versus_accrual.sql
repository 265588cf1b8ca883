WITH payments AS (
    SELECT department_name, payment_date, amount
    FROM payroll
    JOIN employees ON employees.id = employee_id
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
), booked AS (
    SELECT department_name, payment_date AS booked_on, amount AS cash, 0 AS accrual FROM payments
    UNION ALL
    SELECT department_name, payment_date - INTERVAL 1 MONTH, 0, amount FROM payments
)
SELECT
    department_name,
    date_trunc('quarter', booked_on)::DATE AS quarter_start,
    sum(cash)::DECIMAL(28, 2) AS cash_total,
    sum(accrual)::DECIMAL(28, 2) AS accrual_total,
    (sum(accrual) - sum(cash))::DECIMAL(28, 2) AS difference
FROM booked
GROUP BY ALL
