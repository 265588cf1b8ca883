WITH missing (table_name, row_id, column_name) AS (
    SELECT 'hire_requests', id, 'first_name' FROM hire_requests WHERE first_name IS NULL
    UNION SELECT 'hire_requests', id, 'last_name' FROM hire_requests WHERE last_name IS NULL
    UNION SELECT 'hire_requests', id, 'hire_date' FROM hire_requests WHERE hire_date IS NULL
    UNION SELECT 'payment_requests', id, 'employee_id' FROM payment_requests
        WHERE employee_id IS NULL
    UNION SELECT 'payment_requests', id, 'payment_type' FROM payment_requests
        WHERE payment_type IS NULL
    UNION SELECT 'payment_requests', id, 'amount' FROM payment_requests WHERE amount IS NULL
    UNION SELECT 'payment_requests', id, 'payment_date' FROM payment_requests
        WHERE payment_date IS NULL
    UNION SELECT 'employees', id, 'salary' FROM employees WHERE salary IS NULL
    UNION SELECT 'employee_changes', id, 'salary' FROM employee_changes
        WHERE salary IS NULL AND list_contains(assigned, 'salary')
)
SELECT * FROM missing
