WITH parsed AS (
    SELECT DISTINCT * REPLACE (
        if(amount SIMILAR TO '[0-9]+(\.[0-9]+)?', try_cast(amount AS DECIMAL(18, 2)), NULL)
            AS amount,
        if(
            payment_date SIMILAR TO '[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}'
                AND payment_date NOT LIKE '0000%',
            try_strptime(replace(payment_date, '-', ''), '%Y%m%d')::DATE,
            NULL
        ) AS payment_date
    )
    FROM payment_requests
), screened AS (
    SELECT
        *,
        CASE
            WHEN employee_id IS NULL OR employee_id NOT IN (SELECT id FROM employees)
                THEN 'bad_employee'
            WHEN payment_type IS NULL OR length(payment_type) > 20 THEN 'bad_type'
            WHEN coalesce(amount, 0) = 0 THEN 'bad_amount'
            WHEN payment_date IS NULL THEN 'bad_date'
            WHEN bonus_type_id IS NOT NULL AND bonus_type_id NOT IN (SELECT id FROM bonus_types)
                THEN 'bad_bonus_type'
        END AS fault
    FROM parsed
), judged AS (
    SELECT
        id AS request_id, batch_id, amount, payment_date,
        coalesce(fault, if(count(fault) OVER (PARTITION BY batch_id) > 0, 'blocked', 'posted'))
            AS verdict
    FROM screened
)
SELECT
    *,
    if(verdict = 'posted', row_number() OVER (PARTITION BY verdict ORDER BY request_id), NULL)
        + (SELECT coalesce(max(id), 0) FROM payroll) AS payment_id
FROM judged
