SELECT
    employees.id AS employee_id,
    department_name,
    salary,
    dense_rank() OVER (PARTITION BY department_name ORDER BY salary DESC NULLS LAST) AS salary_rank
FROM employees
LEFT JOIN positions ON positions.id = position_id
LEFT JOIN departments ON departments.id = department_id
WHERE dismiss_date IS NULL
