SELECT
    min(id) AS first_id, employee_id, payment_type, amount, payment_date, bonus_type_id,
    count(*) AS copies,
    (sum(amount) - amount)::DECIMAL(28, 2) AS excess_amount
FROM payroll
GROUP BY employee_id, payment_type, amount, payment_date, bonus_type_id
HAVING count(*) > 1
