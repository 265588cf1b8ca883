-- Lists every reference as a link, and follows the links back from the faulty rows.
WITH RECURSIVE entries (table_name, row_id, too_long, not_positive, duplicate) AS MATERIALIZED (
    SELECT 'departments', id, length(department_name) > 100, false, false FROM departments
    UNION ALL SELECT 'positions', id, length(position_name) > 100, false, false FROM positions
    UNION ALL SELECT 'bonus_types', id, length(bonus_name) > 50, false, false FROM bonus_types
    UNION ALL SELECT
        'dismissal_reasons', id, length(reason_name) > 100, false,
        id > min(id) OVER (PARTITION BY reason_name)
    FROM dismissal_reasons
    UNION ALL SELECT
        'employees', id,
        length(email) > 100
            OR greatest(length(first_name), length(last_name), length(middle_name)) > 50,
        false, id > min(id) OVER (PARTITION BY email)
    FROM employees
    UNION ALL SELECT 'payroll', id, length(payment_type) > 20, amount <= 0, false FROM payroll
    UNION ALL SELECT
        'salary_history', id, false, false, id > min(id) OVER (PARTITION BY employee_id, date_from)
    FROM salary_history
    UNION ALL SELECT 'dismissed_employees', id, false, false, false FROM dismissed_employees
), links (table_name, row_id, parent, parent_id) AS MATERIALIZED (
    SELECT 'positions', id, 'departments', department_id FROM positions
    UNION ALL SELECT 'employees', id, 'positions', position_id FROM employees
    UNION ALL SELECT 'employees', id, 'employees', manager_id FROM employees
    UNION ALL SELECT 'payroll', id, 'employees', employee_id FROM payroll
    UNION ALL SELECT 'payroll', id, 'bonus_types', bonus_type_id FROM payroll
    UNION ALL SELECT 'salary_history', id, 'employees', employee_id FROM salary_history
    UNION ALL SELECT 'dismissed_employees', id, 'employees', employee_id FROM dismissed_employees
    UNION ALL SELECT 'dismissed_employees', id, 'dismissal_reasons', dismissal_reason_id
    FROM dismissed_employees
), dangling AS (
    SELECT DISTINCT table_name, row_id, true AS unknown_parent
    FROM links
    ANTI JOIN entries ON entries.table_name = parent AND entries.row_id = parent_id
    WHERE parent_id IS NOT NULL
), faulty AS MATERIALIZED (
    SELECT
        table_name,
        row_id,
        CASE
            WHEN too_long THEN 'too_long'
            WHEN not_positive THEN 'not_positive'
            WHEN duplicate THEN 'duplicate'
            WHEN unknown_parent THEN 'unknown_parent'
        END AS reason
    FROM entries
    LEFT JOIN dangling USING (table_name, row_id)
    WHERE reason IS NOT NULL
), reached AS (
    SELECT table_name, row_id FROM faulty
    UNION
    SELECT links.table_name, links.row_id
    FROM links
    JOIN reached ON reached.table_name = parent AND reached.row_id = parent_id
)
SELECT table_name, row_id, coalesce(reason, 'quarantined_parent') AS reason
FROM reached
LEFT JOIN faulty USING (table_name, row_id)
