WITH due AS (
    SELECT id AS employee_id, pay_date
    FROM (SELECT *, make_date(2026, unnest(generate_series(1, 7)), 5) AS pay_date FROM employees)
    WHERE pay_date BETWEEN hire_date AND coalesce(dismiss_date, pay_date)
), expected AS (
    SELECT due.*, salary_amount AS expected_amount
    FROM due
    LEFT JOIN salary_history history
        ON history.employee_id = due.employee_id
        AND pay_date BETWEEN date_from AND coalesce(date_to, DATE 'infinity')
    QUALIFY row_number()
        OVER (PARTITION BY due.employee_id, pay_date ORDER BY date_from DESC, id DESC) = 1
), compared AS (
    SELECT
        expected.*,
        count(amount) AS payments,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid_amount
    FROM expected
    LEFT JOIN payroll
        ON payroll.employee_id = expected.employee_id
        AND payment_type = 'Salary'
        AND last_day(payment_date) = last_day(pay_date)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN expected_amount IS NULL THEN 'no_version'
        WHEN payments = 0 THEN 'missed'
        WHEN paid_amount < expected_amount THEN 'underpaid'
        WHEN paid_amount > expected_amount THEN 'overpaid'
    END AS finding
FROM compared
WHERE finding IS NOT NULL
