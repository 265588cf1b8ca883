WITH earned AS (
    SELECT
        employee_id,
        date_trunc('quarter', payment_date - INTERVAL 1 MONTH)::DATE AS quarter_start,
        trunc(sum(amount))::BIGINT AS total
    FROM payroll
    GROUP BY ALL
), ranked AS (
    SELECT *, ntile(4) OVER (PARTITION BY quarter_start ORDER BY total DESC, employee_id) AS segment
    FROM earned
    WHERE total > 0
)
SELECT
    now.quarter_start,
    coalesce(earlier.segment, 0)::INT AS from_segment,
    now.segment::INT AS to_segment,
    count(*) AS people,
    sum(now.total)::BIGINT AS total_amount
FROM ranked now
LEFT JOIN ranked earlier
    ON earlier.employee_id = now.employee_id
    AND earlier.quarter_start = now.quarter_start - INTERVAL 3 MONTH
GROUP BY ALL
