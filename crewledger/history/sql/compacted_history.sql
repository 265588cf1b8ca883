WITH marked AS (
    SELECT
        *,
        lag(date_to) OVER in_time + 1 IS DISTINCT FROM date_from
            OR lag(salary_amount) OVER in_time IS DISTINCT FROM salary_amount
            OR lag(bonus_percent) OVER in_time IS DISTINCT FROM bonus_percent
            OR lag(position_id) OVER in_time IS DISTINCT FROM position_id AS starts_run
    FROM salary_history
    WINDOW in_time AS (PARTITION BY employee_id ORDER BY date_from, id)
), runs AS (
    SELECT *, sum(starts_run::INT) OVER (PARTITION BY employee_id ORDER BY date_from, id) AS run
    FROM marked
)
SELECT
    first(id ORDER BY date_from, id) AS id,
    employee_id,
    salary_amount,
    bonus_percent,
    min(date_from) AS date_from,
    last(date_to ORDER BY date_from, id) AS date_to,
    position_id,
    count(*) AS versions
FROM runs
GROUP BY employee_id, run, salary_amount, bonus_percent, position_id
