WITH open_versions AS (
    SELECT *
    FROM salary_history
    WHERE date_to IS NULL
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY date_from DESC, id DESC) = 1
), tested AS (
    SELECT
        person.id AS employee_id,
        unnest(CASE
            WHEN person.id NOT IN (SELECT employee_id FROM salary_history) THEN ['no_history']
            WHEN kept.id IS NULL THEN ['no_open_version']
            ELSE [
                if(salary IS DISTINCT FROM salary_amount, 'salary', NULL),
                if(person.bonus_percent IS DISTINCT FROM kept.bonus_percent, 'bonus_percent', NULL),
                if(person.position_id IS DISTINCT FROM kept.position_id, 'position_id', NULL)
            ]
        END) AS problem,
        kept.id AS version_id
    FROM employees person LEFT JOIN open_versions kept ON kept.employee_id = person.id
)
SELECT * FROM tested WHERE problem IS NOT NULL
