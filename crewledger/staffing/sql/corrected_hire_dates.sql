WITH rules (rule_no, position_id, first_name, hire_date) AS (
    VALUES
        (1, 501, NULL, DATE '2023-02-14'),
        (2, 601, NULL, DATE '2023-04-26'),
        (3, 701, 'Velmira', DATE '2022-08-28'),
        (4, 701, 'Тавор', DATE '2023-05-18')
)
SELECT
    id AS employee_id,
    employees.hire_date AS old_hire_date,
    rule_no,
    coalesce(rules.hire_date, employees.hire_date) AS hire_date
FROM employees
LEFT JOIN rules
    ON rules.position_id = employees.position_id
    AND coalesce(rules.first_name = employees.first_name, true)
