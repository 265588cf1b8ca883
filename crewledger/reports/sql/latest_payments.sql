SELECT id, employee_id, payment_type, amount, payment_date, bonus_type_id
FROM payroll
ORDER BY payment_date DESC, id DESC
LIMIT 5
