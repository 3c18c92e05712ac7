WITH held AS (SELECT *, row_number() OVER () AS held_row FROM {{quality_quarantine}}),
offers AS (
    SELECT
        any_value(held) AS own,
        first(c.first_name ORDER BY changed_at, change_id)
            FILTER (held.first_name IS NULL AND c.first_name IS NOT NULL) AS new_first_name,
        first(c.last_name ORDER BY changed_at, change_id)
            FILTER (held.last_name IS NULL AND c.last_name IS NOT NULL) AS new_last_name,
        first(c.salary ORDER BY changed_at, change_id)
            FILTER ((held.salary > 0) IS NOT true AND c.salary > 0) AS new_salary,
        first(c.hire_date ORDER BY changed_at, change_id)
            FILTER ((held.hire_date <= export_date) IS NOT true AND c.hire_date <= export_date) AS new_hire_date
    FROM held
    LEFT JOIN (FROM {{distinct_changes}} WHERE change_type <> 'delete') AS c
        ON c.employee_id = held.employee_id AND (changed_at AT TIME ZONE 'UTC')::DATE > export_date
    GROUP BY held_row
)
SELECT
    own.export_date AS export_date,
    own.employee_id AS employee_id,
    coalesce(new_first_name, own.first_name) AS first_name,
    coalesce(new_last_name, own.last_name) AS last_name,
    coalesce(new_salary, own.salary) AS salary,
    coalesce(new_hire_date, own.hire_date) AS hire_date,
    concat_ws(
        ',',
        if(new_first_name IS NULL, NULL, 'first_name'),
        if(new_last_name IS NULL, NULL, 'last_name'),
        if(new_salary IS NULL, NULL, 'salary'),
        if(new_hire_date IS NULL, NULL, 'hire_date')
    ) AS mended_fields,
    (employee_id <> '' AND (first_name || last_name) IS NOT NULL AND salary > 0 AND hire_date <= export_date) IS true
        AS released
FROM offers
