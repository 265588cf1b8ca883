SELECT
    (SELECT coalesce(max(id), 0) FROM salary_history)
        + row_number() OVER (ORDER BY person.id) AS id,
    person.id AS employee_id,
    salary AS salary_amount,
    bonus_percent::DECIMAL(5, 2) AS bonus_percent,
    hire_date AS date_from,
    NULL::DATE AS date_to,
    position_id
FROM employees person
WHERE salary IS NOT NULL
    AND coalesce(abs(person.bonus_percent), 0) <= 999.99
    AND person.id NOT IN (SELECT employee_id FROM salary_history)
