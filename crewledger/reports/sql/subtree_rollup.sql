WITH RECURSIVE chains AS (
    SELECT id, dismiss_date, [id] AS upward
    FROM employees
    WHERE manager_id IS NULL OR manager_id NOT IN (SELECT id FROM employees)
    UNION ALL
    SELECT employees.id, employees.dismiss_date, list_prepend(employees.id, upward)
    FROM chains JOIN employees ON employees.manager_id = chains.id
), members AS (
    SELECT id, dismiss_date, unnest(upward) AS head, generate_subscripts(upward, 1) - 1 AS links
    FROM chains
), costs AS (
    SELECT employee_id AS id, sum(amount) AS amount
    FROM payroll
    WHERE payment_date BETWEEN DATE '2026-05-01' AND DATE '2026-07-31'
    GROUP BY employee_id
)
SELECT
    head AS employee_id,
    count(*) AS people,
    count(*) FILTER (dismiss_date IS NULL) AS active_people,
    max(links)::INT AS levels_below,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS quarter_cost
FROM members LEFT JOIN costs USING (id)
GROUP BY head
