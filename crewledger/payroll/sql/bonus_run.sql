WITH due AS (
    SELECT
        id AS employee_id,
        pay_date + 5 AS payment_date,
        if(month(pay_date) <= 4, 1, 2) AS run_no,
        'Bonus' AS payment_type,
        1::BIGINT AS bonus_type_id,
        try_cast(salary::DECIMAL(38, 2) * bonus_percent * 0.01 AS DECIMAL(18, 2)) AS amount,
        coalesce(amount, 0) <= 0 AS invalid
    FROM (SELECT *, make_date(2026, unnest(generate_series(1, 7)), 5) AS pay_date FROM employees)
    WHERE pay_date BETWEEN hire_date AND coalesce(dismiss_date, pay_date)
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
