WITH payments AS (
    SELECT
        department_name,
        year(payment_date)::INT AS pay_year,
        employee_id,
        amount,
        CASE
            WHEN payment_type = 'Salary' THEN 0
            WHEN payment_type = 'Bonus' AND bonus_type_id IN (1, 2, 3, 4) THEN bonus_type_id
            ELSE -1
        END AS kind
    FROM payroll
    JOIN employees ON employees.id = employee_id
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
)
SELECT
    department_name,
    pay_year,
    sum(if(kind = 0, amount, 0))::DECIMAL(28, 2) AS salary_total,
    sum(if(kind = 1, amount, 0))::DECIMAL(28, 2) AS monthly_bonus,
    sum(if(kind = 2, amount, 0))::DECIMAL(28, 2) AS quarterly_bonus,
    sum(if(kind = 3, amount, 0))::DECIMAL(28, 2) AS annual_bonus,
    sum(if(kind = 4, amount, 0))::DECIMAL(28, 2) AS merit_bonus,
    sum(if(kind = -1, amount, 0))::DECIMAL(28, 2) AS other_total,
    count(DISTINCT employee_id) FILTER (kind > 0) AS bonus_recipients
FROM payments
GROUP BY ALL
