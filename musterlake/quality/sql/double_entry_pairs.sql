WITH named AS (
    SELECT DISTINCT
        employee_id, hire_date, lower(trim(first_name, ' ')) AS given, lower(trim(last_name, ' ')) AS surname
    FROM bronze_employees
    WHERE employee_id <> '' AND given <> '' AND surname <> ''
)
SELECT
    a.employee_id AS employee_id_a,
    b.employee_id AS employee_id_b,
    min(a.surname <> b.surname)::INTEGER AS name_distance
FROM named AS a
JOIN named AS b ON a.hire_date = b.hire_date AND a.given = b.given AND a.employee_id < b.employee_id
-- At some position, the surnames agree before it, and after skipping it in one of them or in both.
WHERE list_bool_or([
    left(a.surname, i - 1) = left(b.surname, i - 1)
        AND (a.surname[i + 1:] IN (b.surname[i:], b.surname[i + 1:]) OR a.surname[i:] = b.surname[i + 1:])
    FOR i IN range(1, length(a.surname) + 2)
])
GROUP BY a.employee_id, b.employee_id
