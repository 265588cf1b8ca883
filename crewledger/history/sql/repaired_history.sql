-- Finds the version in force on every day on which one starts or has just ended.
WITH days AS (
    SELECT employee_id, date_from AS day FROM salary_history
    UNION
    SELECT employee_id, date_to + 1 FROM salary_history WHERE date_to < DATE '9999-12-31'
), winners AS (
    SELECT days.*, id
    FROM days
    LEFT JOIN salary_history history
        ON history.employee_id = days.employee_id
        AND day BETWEEN date_from AND coalesce(date_to, DATE 'infinity')
    QUALIFY row_number()
        OVER (PARTITION BY days.employee_id, day ORDER BY date_from DESC, id DESC) = 1
), turns AS (
    SELECT * FROM winners
    QUALIFY id IS DISTINCT FROM lag(id) OVER (PARTITION BY employee_id ORDER BY day)
), stretches AS (
    SELECT id, day, lead(day) OVER (PARTITION BY employee_id ORDER BY day) - 1 AS last_day
    FROM turns
)
SELECT
    row_number() OVER (ORDER BY employee_id, day) AS id,
    employee_id,
    salary_amount,
    bonus_percent,
    day AS date_from,
    last_day AS date_to,
    position_id,
    stretches.id AS version_id
FROM stretches JOIN salary_history ON salary_history.id = stretches.id
