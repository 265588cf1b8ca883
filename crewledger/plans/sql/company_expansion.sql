WITH rules (position_id, fixed_id, holder_of) AS (
    VALUES
        (202, 3, NULL), (203, 3, NULL), (501, 1, NULL), (502, NULL, 501),
        (601, 1, NULL), (602, NULL, 601), (701, 2, NULL)
), corrections (position_id, seq, corrected_hire_date) AS (
    VALUES
        (501, NULL, DATE '2023-02-14'), (601, NULL, DATE '2023-04-26'),
        (701, 1, DATE '2022-08-28'), (701, 2, DATE '2023-05-18')
), hires AS (
    SELECT
        position_id,
        salary,
        row_number() OVER (PARTITION BY position_id ORDER BY salary NULLS FIRST) AS seq
    FROM (SELECT *, unnest(range(quantity)) FROM hiring_plan)
    WHERE position_id IN (SELECT id FROM positions)
), staff AS (
    SELECT id, position_id, salary, manager_id FROM employees
    UNION ALL BY NAME
    SELECT
        *,
        (SELECT coalesce(max(id), 0) FROM employees)
            + row_number() OVER (ORDER BY position_id, seq) AS id
    FROM hires
), resolved AS (
    SELECT
        rules.position_id,
        min(boss.id) AS boss_id,
        count(boss.id) > 1 OR (fixed_id IS NOT NULL AND count(boss.id) = 0) AS broken
    FROM rules
    LEFT JOIN staff boss ON boss.id = fixed_id OR boss.position_id = holder_of
    GROUP BY rules.position_id, fixed_id
)
SELECT
    id AS employee_id,
    staff.seq IS NOT NULL AS is_new,
    staff.position_id,
    salary,
    if(broken IS NULL OR bool_or(broken) OVER (), manager_id, boss_id) AS manager_id,
    corrected_hire_date
FROM staff
LEFT JOIN resolved ON resolved.position_id = staff.position_id
LEFT JOIN corrections
    ON corrections.position_id = staff.position_id
    AND (corrections.seq IS NULL OR corrections.seq = staff.seq)
