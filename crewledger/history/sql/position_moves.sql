WITH steps AS (
    SELECT
        employee_id,
        year(date_from)::INT AS move_year,
        lag(position_id) OVER in_time AS from_position_id,
        position_id AS to_position_id,
        salary_amount::DECIMAL(28, 2) - lag(salary_amount) OVER in_time AS difference
    FROM salary_history
    WINDOW in_time AS (PARTITION BY employee_id ORDER BY date_from, id)
)
SELECT
    move_year, from_position_id, to_position_id,
    count(*) AS moves,
    count(DISTINCT employee_id) AS people,
    sum(difference)::DECIMAL(28, 2) AS salary_change,
    former.department_id = latter.department_id AS same_department
FROM steps
LEFT JOIN positions former ON former.id = from_position_id
LEFT JOIN positions latter ON latter.id = to_position_id
WHERE from_position_id <> to_position_id
GROUP BY ALL
