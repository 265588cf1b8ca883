-- Steps through each employee's changes one at a time.
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY employee_id ORDER BY changed_at, id) AS turn,
        list_has_any(assigned, ['salary', 'bonus_percent', 'position_id']) AS tracked,
        list_contains(assigned, 'position_id') AND position_id IS NOT NULL
            AND position_id NOT IN (SELECT id FROM positions)
        OR list_contains(assigned, 'manager_id') AND manager_id IS NOT NULL
            AND manager_id NOT IN (SELECT id FROM employees) AS dangling
    FROM (SELECT DISTINCT * FROM employee_changes)
), states AS (
    SELECT
        id AS employee_id,
        0::BIGINT AS turn,
        struct_pack(salary, bonus_percent, position_id, manager_id) AS terms,
        (SELECT coalesce(max(date_from), '-infinity') FROM salary_history
            WHERE employee_id = employees.id) AS last_day,
        0::BIGINT AS accepted,
        0::BIGINT AS new_versions
    FROM employees
    UNION ALL
    SELECT
        employee_id,
        turn + 1,
        if(ok, proposed, terms),
        if(ok AND tracked, change_day, last_day),
        accepted + ok::INT,
        new_versions + (ok AND tracked)::INT
    FROM (
        SELECT
            states.*,
            tracked,
            changed_at::DATE AS change_day,
            {
                salary: if(list_contains(assigned, 'salary'), salary, terms.salary),
                bonus_percent: if(
                    list_contains(assigned, 'bonus_percent'), bonus_percent, terms.bonus_percent
                ),
                position_id:
                    if(list_contains(assigned, 'position_id'), position_id, terms.position_id),
                manager_id: if(list_contains(assigned, 'manager_id'), manager_id, terms.manager_id)
            } AS proposed,
            NOT dangling AND (
                NOT tracked
                OR proposed['salary'] IS NOT NULL
                    AND coalesce(abs(proposed['bonus_percent']), 0) <= 999.99
                    AND change_day > last_day
            ) AS ok
        FROM states
        JOIN changes ON changes.employee_id = states.employee_id AND changes.turn = states.turn + 1
    )
)
SELECT employee_id, terms.*, accepted, turn - accepted AS rejected, new_versions
FROM states
QUALIFY turn = max(turn) OVER (PARTITION BY employee_id)
