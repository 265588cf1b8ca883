SELECT employee_id, as_of, id AS version_id, salary_amount, bonus_percent, position_id
FROM (
    SELECT *, unnest([DATE '2025-12-31', DATE '2026-03-31', DATE '2026-06-30']) AS as_of
    FROM salary_history
)
WHERE as_of BETWEEN date_from AND coalesce(date_to, as_of)
QUALIFY row_number() OVER (PARTITION BY employee_id, as_of ORDER BY date_from DESC, id DESC) = 1
