SELECT
    employee_id,
    count(*) AS row_count,
    count(DISTINCT (first_name, last_name, email, department, job_title, salary, hire_date, location, status))
        AS record_count,
    concat_ws(
        ',',
        if(count(DISTINCT [first_name]) > 1, 'first_name', NULL),
        if(count(DISTINCT [last_name]) > 1, 'last_name', NULL),
        if(count(DISTINCT [email]) > 1, 'email', NULL),
        if(count(DISTINCT [department]) > 1, 'department', NULL),
        if(count(DISTINCT [job_title]) > 1, 'job_title', NULL),
        if(count(DISTINCT [salary]) > 1, 'salary', NULL),
        if(count(DISTINCT [hire_date]) > 1, 'hire_date', NULL),
        if(count(DISTINCT [location]) > 1, 'location', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL)
    ) AS conflicting_fields
FROM bronze_employees
GROUP BY employee_id
HAVING row_count > 1
