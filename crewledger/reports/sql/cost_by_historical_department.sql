WITH placed AS (
    SELECT positions.id AS position_id, department_name
    FROM positions JOIN departments ON departments.id = department_id
), matched AS (
    SELECT pay.employee_id, payment_date, amount, history.position_id
    FROM payroll pay
    LEFT JOIN salary_history history
        ON history.employee_id = pay.employee_id
        AND payment_date BETWEEN date_from AND coalesce(date_to, DATE 'infinity')
    QUALIFY row_number() OVER (PARTITION BY pay.id ORDER BY date_from DESC, history.id DESC) = 1
), named AS (
    SELECT
        coalesce(past.department_name, '(unassigned)') AS department_name,
        coalesce(present.department_name, '(unassigned)') AS current_name,
        payment_date,
        amount
    FROM matched
    LEFT JOIN placed past ON past.position_id = matched.position_id
    LEFT JOIN employees ON employees.id = employee_id
    LEFT JOIN placed present ON present.position_id = employees.position_id
)
SELECT
    department_name,
    date_trunc('quarter', payment_date)::DATE AS quarter_start,
    count(*) AS payments,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    sum(if(department_name = current_name, 0, amount))::DECIMAL(28, 2) AS moved_amount
FROM named
GROUP BY ALL
