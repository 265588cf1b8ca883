WITH regular AS (
    SELECT *, payment_date AS pay_date FROM payroll WHERE payment_type = 'Salary'
    UNION ALL
    SELECT *, payment_date - 5 FROM payroll WHERE payment_type = 'Bonus' AND bonus_type_id = 1
)
SELECT
    regular.id AS payment_id, employee_id, payment_date, amount,
    if(pay_date < hire_date, 'before_hire', 'after_dismissal') AS problem,
    if(pay_date < hire_date, hire_date - pay_date, pay_date - dismiss_date)::INT AS days_outside
FROM regular JOIN employees ON employees.id = employee_id
WHERE pay_date < hire_date OR pay_date > dismiss_date
