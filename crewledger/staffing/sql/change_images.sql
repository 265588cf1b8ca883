WITH cells AS (
    SELECT
        change.id AS change_id,
        employee_id,
        changed_at,
        assigned,
        unnest(['salary', 'bonus_percent', 'position_id', 'manager_id']) AS column_name,
        unnest([
            change.salary::TEXT, change.bonus_percent::TEXT,
            change.position_id::TEXT, change.manager_id::TEXT
        ]) AS new_value,
        unnest([
            person.salary::TEXT, person.bonus_percent::TEXT,
            person.position_id::TEXT, person.manager_id::TEXT
        ]) AS stored_value
    FROM (SELECT DISTINCT * FROM employee_changes) change
    JOIN employees person ON person.id = employee_id
), images AS (
    SELECT
        change_id,
        column_name,
        employee_id,
        if(row_number() OVER in_order = 1, stored_value, lag(new_value) OVER in_order) AS old_value,
        new_value
    FROM cells
    WHERE list_contains(assigned, column_name)
    WINDOW in_order AS (PARTITION BY employee_id, column_name ORDER BY changed_at, change_id)
)
SELECT *, old_value IS DISTINCT FROM new_value AS differs FROM images
