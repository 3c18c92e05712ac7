SELECT
    employee_id, first_name, last_name, email, department, job_title, salary, hire_date, location, status,
    change_id, changed_at
FROM {{last_changes}}
WHERE change_type <> 'delete'
