WITH RECURSIVE above AS (
    SELECT id, manager_id, manager_id AS reached FROM employees
    UNION
    SELECT above.id, above.manager_id, employees.manager_id
    FROM above JOIN employees ON employees.id = reached
)
SELECT id AS employee_id, manager_id, min(reached) AS cycle_id, count(*) AS cycle_length
FROM above
GROUP BY id, manager_id
HAVING bool_or(reached = id)
