WITH ids (table_name, ids) AS (
    SELECT 'departments', list(id) FROM departments
    UNION ALL SELECT 'positions', list(id) FROM positions
    UNION ALL SELECT 'bonus_types', list(id) FROM bonus_types
    UNION ALL SELECT 'dismissal_reasons', list(id) FROM dismissal_reasons
    UNION ALL SELECT 'employees', list(id) FROM employees
    UNION ALL SELECT 'payroll', list(id) FROM payroll
    UNION ALL SELECT 'salary_history', list(id) FROM salary_history
    UNION ALL SELECT 'dismissed_employees', list(id) FROM dismissed_employees
    UNION ALL SELECT 'employee_changes', list(id) FROM employee_changes
    UNION ALL SELECT 'hire_requests', list(id) FROM hire_requests
    UNION ALL SELECT 'payment_requests', list(id) FROM payment_requests
), counted AS (
    SELECT table_name, id, count(*) AS copies
    FROM (SELECT table_name, unnest(ids) AS id FROM ids)
    GROUP BY ALL
)
SELECT
    table_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS null_ids,
    count(id) FILTER (copies > 1) AS repeated_ids,
    row_count - null_ids - count(id) AS surplus_rows,
    null_ids = 0 AND repeated_ids = 0 AS passed
FROM (SELECT table_name FROM ids) LEFT JOIN counted USING (table_name)
GROUP BY table_name
