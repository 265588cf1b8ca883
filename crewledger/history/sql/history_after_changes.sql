-- Steps through each employee's changes one at a time.
WITH RECURSIVE changes AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (PARTITION BY employee_id ORDER BY changed_at, id) AS turn,
        list_contains(assigned, 'position_id') AND position_id IS NOT NULL
            AND position_id NOT IN (SELECT id FROM positions)
        OR list_contains(assigned, 'manager_id') AND manager_id IS NOT NULL
            AND manager_id NOT IN (SELECT id FROM employees) AS dangling
    FROM (SELECT DISTINCT * FROM employee_changes)
    WHERE list_has_any(assigned, ['salary', 'bonus_percent', 'position_id'])
), states AS (
    SELECT
        id AS employee_id,
        0::BIGINT AS turn,
        struct_pack(salary, bonus_percent, position_id) AS terms,
        (SELECT coalesce(max(date_from), '-infinity') FROM salary_history
            WHERE employee_id = employees.id) AS last_day,
        NULL::BIGINT AS accepted_id
    FROM employees
    UNION ALL
    SELECT
        employee_id, turn + 1, if(ok, proposed, terms), if(ok, change_day, last_day),
        if(ok, id, NULL)
    FROM (
        SELECT
            states.*,
            id,
            changed_at::DATE AS change_day,
            {
                salary: if(list_contains(assigned, 'salary'), salary, terms.salary),
                bonus_percent: if(
                    list_contains(assigned, 'bonus_percent'), bonus_percent, terms.bonus_percent
                ),
                position_id:
                    if(list_contains(assigned, 'position_id'), position_id, terms.position_id)
            } AS proposed,
            NOT dangling
                AND proposed['salary'] IS NOT NULL
                AND coalesce(abs(proposed['bonus_percent']), 0) <= 999.99
                AND change_day > last_day AS ok
        FROM states
        JOIN changes ON changes.employee_id = states.employee_id AND changes.turn = states.turn + 1
    )
), added AS (
    SELECT * FROM states WHERE accepted_id IS NOT NULL
)
SELECT
    'stored' AS origin, id AS origin_id, employee_id, salary_amount, bonus_percent, date_from,
    coalesce(date_to, (SELECT min(last_day) - 1 FROM added WHERE employee_id = kept.employee_id))
        AS date_to,
    position_id
FROM salary_history kept
UNION ALL
SELECT
    'change', accepted_id, employee_id, terms.salary, terms.bonus_percent::DECIMAL(5, 2), last_day,
    lead(last_day) OVER (PARTITION BY employee_id ORDER BY turn) - 1,
    terms.position_id
FROM added
