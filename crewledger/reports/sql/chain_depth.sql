WITH RECURSIVE reached AS (
    SELECT id, id AS root_id, 0 AS depth, if(manager_id IS NULL, 'top', 'dangling') AS chain_end
    FROM employees
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT id FROM employees)
    UNION ALL
    SELECT employees.id, root_id, depth + 1, chain_end
    FROM reached JOIN employees ON employees.manager_id = reached.id
)
SELECT id AS employee_id, root_id, depth, coalesce(chain_end, 'loop') AS chain_end
FROM employees LEFT JOIN reached USING (id)
