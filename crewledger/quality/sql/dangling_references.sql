WITH unmatched (table_name, column_name, row_id, missing_id) AS (
    SELECT 'positions', 'department_id', id, department_id FROM positions
    WHERE department_id NOT IN (SELECT id FROM departments)
    UNION ALL
    SELECT 'employees', 'position_id', id, position_id FROM employees
    WHERE position_id NOT IN (SELECT id FROM positions)
    UNION ALL
    SELECT 'employees', 'manager_id', id, manager_id FROM employees
    WHERE manager_id NOT IN (SELECT id FROM employees)
    UNION ALL
    SELECT 'payroll', 'employee_id', id, employee_id FROM payroll
    WHERE employee_id NOT IN (SELECT id FROM employees)
    UNION ALL
    SELECT 'payroll', 'bonus_type_id', id, bonus_type_id FROM payroll
    WHERE bonus_type_id NOT IN (SELECT id FROM bonus_types)
    UNION ALL
    SELECT 'salary_history', 'employee_id', id, employee_id FROM salary_history
    WHERE employee_id NOT IN (SELECT id FROM employees)
    UNION ALL
    SELECT 'dismissed_employees', 'employee_id', id, employee_id FROM dismissed_employees
    WHERE employee_id NOT IN (SELECT id FROM employees)
    UNION ALL
    SELECT 'dismissed_employees', 'dismissal_reason_id', id, dismissal_reason_id
    FROM dismissed_employees
    WHERE dismissal_reason_id NOT IN (SELECT id FROM dismissal_reasons)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
