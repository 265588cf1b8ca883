WITH latest AS (
    SELECT * FROM dismissed_employees QUALIFY id = max(id) OVER (PARTITION BY employee_id)
), counted AS (
    SELECT
        department_name,
        dismissal_reason_id,
        reason_name,
        count(*) AS leavers,
        sum(latest.dismiss_date - hire_date) AS service_days,
        count(*) FILTER (operation_date::DATE > latest.dismiss_date) AS logged_late
    FROM latest
    JOIN employees ON employees.id = employee_id
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
    LEFT JOIN dismissal_reasons ON dismissal_reasons.id = dismissal_reason_id
    GROUP BY ALL
)
SELECT
    department_name,
    dismissal_reason_id,
    reason_name,
    leavers,
    (leavers * 1000 // sum(leavers) OVER (PARTITION BY department_name) * 0.001)::DECIMAL(10, 2)
        AS reason_share,
    (service_days * 1000 // leavers * 0.001)::DECIMAL(10, 2) AS avg_service_days,
    logged_late
FROM counted
