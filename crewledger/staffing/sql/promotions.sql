WITH promoted AS (
    SELECT
        person.id AS employee_id,
        (2026 - year(hire_date))::INT AS tenure_years,
        salary AS old_salary,
        202::BIGINT AS new_position_id,
        4000::DECIMAL(18, 2) AS new_salary,
        (SELECT count(*) FROM salary_history WHERE employee_id = person.id AND date_to IS NULL)
            AS open_versions,
        coalesce(abs(bonus_percent), 0) > 999.99
            OR person.id IN (SELECT employee_id FROM salary_history WHERE date_from = '2026-08-15')
            OR 202 NOT IN (SELECT id FROM positions) AS invalid
    FROM employees person
    WHERE position_id = 203 AND year(hire_date) < 2024
)
SELECT
    * EXCLUDE (invalid),
    if(invalid, 'invalid', if(bool_or(invalid) OVER (), 'blocked', 'applied')) AS status
FROM promoted
