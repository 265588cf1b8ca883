-- Hands out the positions' ids one after the other.
WITH RECURSIVE added AS (
    SELECT (SELECT coalesce(max(id), 0) FROM departments) + turn AS id, name
    FROM (VALUES (1, 'HR'), (2, 'Marketing'), (3, 'Law')) AS _(turn, name)
), wanted AS (
    SELECT turn, title, coalesce(added.id, 2) AS department_id
    FROM (VALUES
        (1, 'HR Manager', 'HR'),
        (2, 'Recruiter', 'HR'),
        (3, 'Marketing Head', 'Marketing'),
        (4, 'SMM Specialist', 'Marketing'),
        (5, 'Legal Counsel', 'Law'),
        (6, 'Middle Developer', NULL)
    ) AS _(turn, title, name)
    LEFT JOIN added USING (name)
), handed_out AS (
    SELECT 0 AS turn, coalesce(list(id), []) AS taken FROM positions
    UNION ALL
    SELECT
        wanted.turn,
        taken || list_filter(
            range(100 * department_id + 1, 100 * department_id + len(taken) + 2),
            lambda number: NOT list_contains(taken, number)
        )[:1]
    FROM handed_out
    JOIN wanted ON wanted.turn = handed_out.turn + 1
)
SELECT
    'departments' AS table_name, id, department_name AS name, NULL::BIGINT AS department_id,
    false AS is_new
FROM departments
UNION ALL SELECT 'departments', id, name, NULL, true FROM added
UNION ALL SELECT 'positions', id, position_name, department_id, false FROM positions
UNION ALL SELECT 'positions', taken[-1], title, department_id, true
FROM wanted
JOIN handed_out USING (turn)
WHERE 2 IN (SELECT id FROM departments UNION ALL SELECT id FROM added)
