SELECT salary_history.* EXCLUDE (position_id), employees.position_id
FROM salary_history LEFT JOIN employees ON employees.id = employee_id
