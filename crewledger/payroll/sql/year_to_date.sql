SELECT
    id AS payment_id, employee_id, payment_date, amount,
    row_number() OVER so_far AS payment_no,
    (sum(amount) OVER so_far)::DECIMAL(28, 2) AS year_to_date
FROM payroll
WINDOW so_far AS (PARTITION BY employee_id, year(payment_date) ORDER BY payment_date, id)
