WITH versions AS (
    SELECT *, lead(date_from) OVER (PARTITION BY employee_id ORDER BY date_from, id) AS next_from
    FROM salary_history
), found (version_id, problem, employee_id, days) AS (
    SELECT id, 'backwards', employee_id, date_from - date_to FROM versions
    WHERE date_to < date_from
    UNION ALL
    SELECT id, 'gap', employee_id, next_from - date_to - 1 FROM versions
    WHERE next_from > date_to + 1
    UNION ALL
    SELECT id, 'overlap', employee_id, date_to - next_from + 1 FROM versions
    WHERE next_from <= date_to
    UNION ALL
    SELECT id, 'left_open', employee_id, NULL FROM versions
    WHERE date_to IS NULL AND next_from IS NOT NULL
    UNION ALL
    SELECT id, 'last_closed', employee_id, NULL FROM versions
    WHERE date_to IS NOT NULL AND next_from IS NULL
)
SELECT * REPLACE (days::INT AS days) FROM found
