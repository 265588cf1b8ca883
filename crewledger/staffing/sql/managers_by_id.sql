WITH entries AS (
    SELECT employee_id, manager_id, changed_at, id
    FROM employee_changes
    WHERE list_contains(assigned, 'manager_id')
    UNION ALL
    SELECT *, NULL, NULL FROM (VALUES (2, 1), (3, 1), (4, 1), (5, 1), (6, 3))
), last_entries AS (
    SELECT employee_id, manager_id
    FROM entries
    WHERE manager_id IS NULL OR manager_id IN (SELECT id FROM employees)
    QUALIFY row_number()
        OVER (PARTITION BY employee_id ORDER BY changed_at DESC NULLS LAST, id DESC) = 1
)
SELECT
    employees.id AS employee_id,
    employees.manager_id AS old_manager_id,
    last_entries.employee_id IS NOT NULL AS listed,
    last_entries.manager_id
FROM employees LEFT JOIN last_entries ON last_entries.employee_id = employees.id
