WITH placed AS (
    SELECT employees.id AS employee_id, department_name
    FROM employees
    JOIN positions ON positions.id = position_id
    JOIN departments ON departments.id = department_id
), cash AS (
    SELECT trunc(sum(amount)) AS total
    FROM payroll JOIN placed USING (employee_id)
    WHERE payment_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-30'
    GROUP BY department_name
), accrual AS (
    SELECT trunc(sum(amount)) AS total
    FROM payroll JOIN placed USING (employee_id)
    WHERE payment_date BETWEEN DATE '2026-05-01' AND DATE '2026-07-31'
    GROUP BY department_name
), personal AS (
    SELECT trunc(sum(amount)) AS total
    FROM payroll JOIN employees ON employees.id = employee_id
    WHERE payment_date BETWEEN DATE '2026-05-01' AND DATE '2026-07-31'
    GROUP BY employee_id
    HAVING sum(amount) >= 1
)
SELECT 'overview' AS report, 1::BIGINT AS row_count, NULL::BIGINT AS control_total
UNION ALL SELECT 'latest_payments', least(count(*), 5), NULL FROM payroll
UNION ALL SELECT 'latest_dismissals', least(count(*), 5), NULL FROM dismissed_employees
UNION ALL SELECT 'employee_preview', least(count(*), 5), NULL FROM employees
UNION ALL SELECT 'churn_by_department', count(DISTINCT department_name), NULL FROM placed
UNION ALL SELECT 'cashflow_by_department', count(*), coalesce(sum(total), 0)::BIGINT FROM cash
UNION ALL SELECT 'accrual_by_department', count(*), coalesce(sum(total), 0)::BIGINT FROM accrual
UNION ALL SELECT 'accrual_by_employee', count(*), coalesce(sum(total), 0)::BIGINT FROM personal
