SELECT
    person.id AS employee_id,
    concat(person.last_name, ' ', person.first_name, ' ', person.middle_name) AS full_name,
    person.email,
    position_name,
    department_name,
    coalesce(boss.last_name || ' ' || left(boss.first_name, 1) || '.', 'Топ-менеджмент')
        AS manager_short_name,
    person.salary AS current_salary,
    person.bonus_percent,
    (2026 - year(person.birthday))::INT AS age,
    (2026 - year(person.hire_date))::INT AS seniority_years,
    person.hire_date,
    if(person.dismiss_date IS NULL, 'Работает', 'Уволен') AS status
FROM employees person
LEFT JOIN employees boss ON boss.id = person.manager_id
LEFT JOIN positions ON positions.id = person.position_id
LEFT JOIN departments ON departments.id = department_id
