SELECT
    department_name AS department,
    count(*) AS total_ever,
    count(dismiss_date) AS total_dismissed,
    (total_dismissed * 1000 // total_ever * 0.001)::DECIMAL(10, 2) AS churn_rate
FROM employees
JOIN positions ON positions.id = position_id
JOIN departments ON departments.id = department_id
GROUP BY department_name
ORDER BY churn_rate DESC, department
