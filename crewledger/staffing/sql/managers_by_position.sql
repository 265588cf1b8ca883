WITH rules (position_id, fixed_id, holder_of) AS (
    VALUES
        (202, 3, NULL), (203, 3, NULL), (501, 1, NULL), (502, NULL, 501),
        (601, 1, NULL), (602, NULL, 601), (701, 2, NULL)
), resolved AS (
    SELECT
        rules.position_id,
        min(boss.id) AS boss_id,
        count(boss.id) > 1 OR (fixed_id IS NOT NULL AND count(boss.id) = 0) AS broken
    FROM rules
    LEFT JOIN employees boss ON boss.id = fixed_id OR boss.position_id = holder_of
    GROUP BY rules.position_id, fixed_id
), judged AS (
    SELECT *, count(*) FILTER (broken) OVER () = 0 AS applied
    FROM employees LEFT JOIN resolved USING (position_id)
)
SELECT
    id AS employee_id,
    position_id,
    manager_id AS old_manager_id,
    if(applied AND broken IS NOT NULL, boss_id, manager_id) AS manager_id,
    applied
FROM judged
