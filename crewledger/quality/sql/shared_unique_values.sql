WITH holders (constraint_name, key_text, is_stored) AS (
    SELECT 'email', email, true FROM employees
    UNION ALL
    SELECT 'email', email, false FROM (SELECT DISTINCT * FROM hire_requests)
    UNION ALL
    SELECT 'version_day', employee_id || '/' || date_from, true FROM salary_history
    UNION ALL
    SELECT 'version_day', employee_id || '/' || changed_at::DATE, false
    FROM (SELECT DISTINCT * FROM employee_changes)
    WHERE list_has_any(assigned, ['salary', 'bonus_percent', 'position_id'])
    UNION ALL
    SELECT 'reason_name', reason_name, true FROM dismissal_reasons
)
SELECT
    constraint_name,
    key_text,
    count(*) FILTER (is_stored) AS stored_rows,
    count(*) FILTER (NOT is_stored) AS incoming_rows
FROM holders
GROUP BY ALL
HAVING count(*) > 1
