SELECT id AS payment_id, 'amount_positive' AS rule_name, employee_id, true AS enforced
FROM payroll WHERE amount <= 0
UNION ALL
SELECT id, 'type_known', employee_id, false
FROM payroll WHERE payment_type NOT IN ('Salary', 'Bonus')
UNION ALL
SELECT id, 'bonus_type_only_for_bonus', employee_id, false
FROM payroll WHERE bonus_type_id IS NOT NULL AND payment_type <> 'Bonus'
