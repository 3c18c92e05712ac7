SELECT
    department,
    count(*) AS bronze_rows,
    count(*) FILTER (fate = 'name') AS dropped_name,
    count(*) FILTER (fate = 'salary') AS dropped_salary,
    count(*) FILTER (fate = 'hire date') AS dropped_hire_date,
    count(*) FILTER (fate = 'kept') AS silver_rows,
    count(*) FILTER (fate = 'kept' AND is_warned) AS warned_rows,
    silver_rows AS reported_rows
FROM (
    SELECT
        department,
        CASE
            WHEN full_name IS NULL THEN 'name'
            WHEN salary <= 0 THEN 'salary'
            WHEN hire_date <= DATE '2026-05-03' THEN 'kept'
            ELSE 'hire date'
        END AS fate,
        salary < 250000 OR salary > 2000000 OR NOT regexp_matches(ifnull(email, ''), '(?s)@.*\.') AS is_warned
    FROM {{silver_enrich}}
)
GROUP BY department
