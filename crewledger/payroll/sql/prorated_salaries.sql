-- Walks through everyone's employment day by day.
WITH days AS (
    SELECT id AS employee_id, day
    FROM (
        SELECT *, hire_date + unnest(range(DATE '2026-08-16' - hire_date))::INT AS day
        FROM employees
    )
    WHERE day BETWEEN hire_date AND coalesce(dismiss_date, day)
), priced AS (
    SELECT days.*, salary_amount
    FROM days
    LEFT JOIN salary_history history
        ON history.employee_id = days.employee_id
        AND day BETWEEN date_from AND coalesce(date_to, DATE 'infinity')
    QUALIFY row_number()
        OVER (PARTITION BY days.employee_id, day ORDER BY date_from DESC, id DESC) = 1
)
SELECT
    employee_id,
    date_trunc('month', day)::DATE AS month_start,
    count(*)::INT AS days_employed,
    (count(*) - count(salary_amount))::INT AS days_without_terms,
    ((coalesce(sum(salary_amount), 0) * 1000)::HUGEINT // day(last_day(min(day))) * 0.001)
        ::DECIMAL(18, 2) AS earned
FROM priced
GROUP BY ALL
