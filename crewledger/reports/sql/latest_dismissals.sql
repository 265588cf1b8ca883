SELECT id, employee_id, dismiss_date, operation_date, dismissal_reason_id
FROM dismissed_employees
ORDER BY dismiss_date DESC, id DESC
LIMIT 5
