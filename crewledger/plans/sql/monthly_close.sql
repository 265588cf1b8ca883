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
            WHERE employee_id = employees.id) AS last_day
    FROM employees
    UNION ALL
    SELECT
        employee_id,
        turn + 1,
        if(ok, proposed, terms),
        if(ok AND tracked, change_day, last_day)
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
), staff AS (
    SELECT
        id AS employee_id,
        hire_date,
        coalesce((
            SELECT arg_max(log.dismiss_date, log.id) FROM dismissed_employees log
            WHERE log.employee_id = employees.id
        ), dismiss_date) AS last_day_employed,
        make_date(2026, unnest(range(8, 13)), 5) AS pay_date
    FROM employees
), in_force AS (
    SELECT employee_id, pay_date, arg_max(terms, turn) AS terms
    FROM staff
    JOIN states USING (employee_id)
    LEFT JOIN changes USING (employee_id, turn)
    WHERE pay_date BETWEEN hire_date AND coalesce(last_day_employed, pay_date)
        AND (turn = 0 OR changed_at::DATE <= pay_date)
    GROUP BY ALL
), due AS (
    SELECT employee_id, pay_date, 'Salary' AS payment_type, terms.salary AS amount FROM in_force
    UNION ALL
    SELECT employee_id, pay_date, 'Bonus',
        try_cast(terms.salary::DECIMAL(20, 2) * terms.bonus_percent * 0.01 AS DECIMAL(18, 2))
    FROM in_force
), screened AS (
    SELECT
        *,
        CASE
            WHEN EXISTS (
                FROM payroll
                WHERE payroll.employee_id = due.employee_id
                    AND payroll.payment_type = due.payment_type
                    AND (payroll.payment_type = 'Salary' OR bonus_type_id = 1)
                    AND date_trunc('month', payment_date) = date_trunc('month', pay_date)
            ) THEN 'already_paid'
            WHEN coalesce(amount, 0) <= 0 THEN 'invalid'
        END AS obstacle
    FROM due
), judged AS (
    SELECT
        * EXCLUDE (obstacle),
        coalesce(obstacle, if(
            bool_or(obstacle = 'invalid') OVER (PARTITION BY pay_date, payment_type),
            'blocked',
            'posted'
        )) AS status
    FROM screened
)
SELECT
    *,
    if(status = 'posted', (SELECT coalesce(max(id), 0) FROM payroll), NULL)
        + row_number() OVER (PARTITION BY status ORDER BY pay_date, payment_type DESC, employee_id)
        AS payment_id
FROM judged
