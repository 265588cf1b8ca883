WITH payments AS (
    SELECT
        department_name,
        amount,
        payment_type = 'Salary' AS is_salary,
        payment_date >= DATE '2026-05-01' AS is_q2,
        if(payment_date >= DATE '2026-05-01', amount, -amount) AS signed_amount,
        min(payment_date) OVER (PARTITION BY employee_id) < DATE '2026-05-01' AS had_q1,
        max(payment_date) OVER (PARTITION BY employee_id) >= DATE '2026-05-01' AS had_q2
    FROM payroll
    JOIN employees ON employees.id = employee_id
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
    WHERE payment_date BETWEEN DATE '2026-02-01' AND DATE '2026-07-31'
)
SELECT
    department_name,
    sum(if(is_q2, 0, amount))::DECIMAL(28, 2) AS q1_total,
    sum(if(had_q1, 0, signed_amount))::DECIMAL(28, 2) AS joiner_effect,
    sum(if(had_q2, 0, signed_amount))::DECIMAL(28, 2) AS leaver_effect,
    sum(if(had_q1 AND had_q2 AND is_salary, signed_amount, 0))::DECIMAL(28, 2) AS salary_effect,
    sum(if(had_q1 AND had_q2 AND NOT is_salary, signed_amount, 0))::DECIMAL(28, 2) AS other_effect,
    sum(if(is_q2, amount, 0))::DECIMAL(28, 2) AS q2_total
FROM payments
GROUP BY ALL
