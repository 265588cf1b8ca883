WITH milestones AS (
    SELECT *, hire_date + to_months(months) AS milestone
    FROM (SELECT hire_date, dismiss_date, unnest([3, 6, 12, 24, 36]) AS months FROM employees)
)
SELECT
    date_trunc('quarter', hire_date)::DATE AS cohort_start,
    months,
    count(*) AS observed,
    count(*) FILTER (dismiss_date IS NULL OR dismiss_date >= milestone) AS retained,
    (retained * 100000 // observed * 0.00001)::DECIMAL(10, 4) AS retention_rate
FROM milestones
WHERE milestone <= DATE '2026-08-15'
GROUP BY cohort_start, months
