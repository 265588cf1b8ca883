-- Each list holds the filled values per column, then the number of rows.
WITH counted (table_name, counts, last_id) AS (
    SELECT 'departments', [*COLUMNS(*)], (SELECT max(id) FROM departments)
    FROM (SELECT count(COLUMNS(*)), count(*) FROM departments)
    UNION ALL
    SELECT 'positions', [*COLUMNS(*)], (SELECT max(id) FROM positions)
    FROM (SELECT count(COLUMNS(*)), count(*) FROM positions)
    UNION ALL
    SELECT 'bonus_types', [*COLUMNS(*)], (SELECT max(id) FROM bonus_types)
    FROM (SELECT count(COLUMNS(*)), count(*) FROM bonus_types)
    UNION ALL
    SELECT 'dismissal_reasons', [*COLUMNS(*)], (SELECT max(id) FROM dismissal_reasons)
    FROM (SELECT count(COLUMNS(*)), count(*) FROM dismissal_reasons)
    UNION ALL
    SELECT 'employees', [*COLUMNS(*)], (SELECT max(id) FROM employees)
    FROM (SELECT count(COLUMNS(*)), count(*) FROM employees)
    UNION ALL
    SELECT 'payroll', [*COLUMNS(*)], (SELECT max(id) FROM payroll)
    FROM (SELECT count(COLUMNS(*)), count(*) FROM payroll)
    UNION ALL
    SELECT 'salary_history', [*COLUMNS(*)], (SELECT max(id) FROM salary_history)
    FROM (SELECT count(COLUMNS(*)), count(*) FROM salary_history)
    UNION ALL
    SELECT 'dismissed_employees', [*COLUMNS(*)], (SELECT max(id) FROM dismissed_employees)
    FROM (SELECT count(COLUMNS(*)), count(*) FROM dismissed_employees)
)
SELECT
    table_name,
    column_name,
    ordinal_position AS ordinal,
    counts[-1] AS row_count,
    counts[-1] - counts[ordinal_position] AS null_count,
    coalesce(last_id, 0) AS last_id
FROM counted JOIN information_schema.columns USING (table_name)
