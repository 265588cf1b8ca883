WITH RECURSIVE walks AS (
    SELECT person.id, person.manager_id, [boss.id] AS passed, boss.manager_id AS next_id
    FROM employees person
    JOIN employees boss ON boss.id = person.manager_id
    WHERE person.dismiss_date IS NULL AND boss.dismiss_date IS NOT NULL
    UNION ALL
    SELECT walks.id, walks.manager_id, list_append(passed, boss.id), boss.manager_id
    FROM walks
    JOIN employees boss ON boss.id = next_id
    WHERE boss.dismiss_date IS NOT NULL AND NOT list_contains(passed, boss.id)
)
SELECT
    walks.id AS employee_id,
    walks.manager_id,
    max(acting.id) AS acting_manager_id,
    (max(len(passed) + 1) FILTER (acting.id IS NOT NULL))::INT AS links_up
FROM walks
LEFT JOIN employees acting
    ON acting.id = next_id AND acting.dismiss_date IS NULL AND acting.id <> walks.id
GROUP BY walks.id, walks.manager_id
