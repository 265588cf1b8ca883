SELECT
    boss.id AS manager_id,
    boss.dismiss_date IS NOT NULL AS manager_dismissed,
    count(*) AS total_ever,
    count(*) FILTER (member.dismiss_date IS NULL) AS active_reports,
    coalesce(sum(member.salary) FILTER (member.dismiss_date IS NULL), 0)::DECIMAL(28, 2)
        AS active_salary,
    ((total_ever - active_reports) * 1000 // total_ever * 0.001)::DECIMAL(10, 2) AS churn_rate
FROM employees boss
JOIN employees member ON member.manager_id = boss.id AND member.id <> boss.id
GROUP BY boss.id, boss.dismiss_date
