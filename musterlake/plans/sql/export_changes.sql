WITH field_values AS (
    SELECT
        later_date,
        employee_id,
        is_later,
        unnest(range(1, 10)) AS field,
        unnest([
            first_name, last_name, email, department, job_title,
            if(salary = 0, '0', salary::VARCHAR), hire_date::VARCHAR, location, status
        ]) AS field_value
    FROM {{compared_exports}}
    WHERE employee_id <> ''
),
value_sets AS (
    SELECT
        later_date,
        employee_id,
        field,
        list_sort(list(DISTINCT field_value) FILTER (NOT is_later)) AS earlier,
        list_sort(list(DISTINCT field_value) FILTER (is_later)) AS later
    FROM field_values
    GROUP BY later_date, employee_id, field
)
SELECT
    later_date AS export_date,
    employee_id,
    CASE WHEN count(earlier) = 0 THEN 'added' WHEN count(later) = 0 THEN 'removed' ELSE 'changed' END AS change_kind,
    string_agg(
        [
            'first_name', 'last_name', 'email', 'department', 'job_title', 'salary', 'hire_date', 'location', 'status'
        ][field],
        ',' ORDER BY field
    ) FILTER (earlier IS NOT NULL AND later IS NOT NULL) AS changed_fields
FROM value_sets
WHERE earlier IS DISTINCT FROM later
GROUP BY later_date, employee_id
