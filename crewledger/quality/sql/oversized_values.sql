WITH all_rows AS (
    SELECT 'employees' AS table_name, * FROM employees
    UNION ALL BY NAME SELECT 'hire_requests' AS table_name, * FROM hire_requests
    UNION ALL BY NAME SELECT 'employee_changes' AS table_name, * FROM employee_changes
    UNION ALL BY NAME SELECT 'payroll' AS table_name, id, payment_type FROM payroll
    UNION ALL BY NAME SELECT 'payment_requests' AS table_name, * FROM payment_requests
), sizes AS (
    SELECT
        table_name,
        id AS row_id,
        unnest(['first_name', 'last_name', 'middle_name', 'email', 'payment_type', 'bonus_percent'])
            AS column_name,
        unnest([50, 50, 50, 100, 20, 3]) AS allowed_size,
        length(unnest([
            first_name, last_name, middle_name, email, payment_type,
            split_part(abs(bonus_percent)::TEXT, '.', 1)
        ]))::INT AS actual_size
    FROM all_rows
)
SELECT DISTINCT * FROM sizes WHERE actual_size > allowed_size
