-- Each export's rows, bad ids and silver figures as of its own date.
SELECT
    export_date,
    count(*) AS input_rows,
    count(*) FILTER (ifnull(employee_id, '') = '') AS bad_id_rows,
    count(*) FILTER (is_kept) AS silver_rows,
    count(*) FILTER (is_kept AND lower(status) = 'active') AS active_employees
FROM (
    SELECT *, (first_name || last_name) IS NOT NULL AND salary > 0 AND hire_date <= export_date AS is_kept
    FROM employee_exports
)
GROUP BY export_date
