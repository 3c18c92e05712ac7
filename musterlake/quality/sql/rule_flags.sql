-- The outcome of each standing rule for raw rows that carry their as-of date.
SELECT
    as_of,
    employee_id,
    ifnull(employee_id, '') <> '' AS valid_employee_id,
    (first_name || last_name) IS NOT NULL AS valid_name,
    true AS valid_department,
    pay > 0 AS valid_salary,
    ifnull(hire_date <= as_of, false) AS valid_hire_date,
    true AS valid_location,
    regexp_matches(ifnull(email, ''), '(?s)@.*\.') AS valid_email_format,
    pay >= 250000 AND pay <= 2000000 AS reasonable_salary_range
FROM (SELECT *, coalesce(try_cast(salary AS FLOAT), salary, 0) AS pay FROM $rows)
