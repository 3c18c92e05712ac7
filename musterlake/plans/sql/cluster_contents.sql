-- What silver holds per department and status, however its files are laid out.
SELECT
    department,
    status,
    count(*) AS employee_count,
    min(hire_date) AS first_hire_date,
    max(hire_date) AS last_hire_date
FROM {{silver_employees}}
GROUP BY department, status
