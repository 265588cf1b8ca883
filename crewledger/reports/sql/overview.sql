SELECT
    (SELECT count(*) - count(dismiss_date) FROM employees) AS active_employees,
    (SELECT count(dismiss_date) FROM employees) AS dismissed_employees,
    count(*) AS total_payments,
    min(payment_date) AS first_payment,
    max(payment_date) AS last_payment
FROM payroll
