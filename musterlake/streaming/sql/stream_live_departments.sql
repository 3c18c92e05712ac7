SELECT
    ifnull(department, 'Unknown') AS department,
    count(*) AS employee_count,
    count(*) FILTER (lower(status) = 'active') AS active_count,
    ifnull(sum(salary) FILTER (lower(status) = 'active' AND isfinite(salary) AND salary > 0), 0) AS active_payroll_zar
FROM {{employee_upsert}}
GROUP BY 1
