WITH due AS (
    SELECT
        id AS employee_id,
        payment_date,
        if(month(payment_date) <= 4, 1, 2) AS run_no,
        'Salary' AS payment_type,
        salary AS amount,
        coalesce(salary, 0) <= 0 AS invalid
    FROM (SELECT *, make_date(2026, unnest(range(1, 8)), 5) AS payment_date FROM employees)
    WHERE payment_date BETWEEN hire_date AND coalesce(dismiss_date, payment_date)
), judged AS (
    SELECT
        * EXCLUDE (invalid),
        if(invalid, 'invalid', if(bool_or(invalid) OVER (PARTITION BY run_no), 'blocked', 'posted'))
            AS status
    FROM due
)
SELECT *, if(status = 'posted', row_number() OVER in_order, NULL) AS payment_id
FROM judged
WINDOW in_order AS (PARTITION BY status ORDER BY payment_date, employee_id)
