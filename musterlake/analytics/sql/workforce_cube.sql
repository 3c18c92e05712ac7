WITH paid AS {{paid_rows}}
SELECT
    department,
    location,
    status,
    count(*) AS employee_count,
    count(*) FILTER (is_active) AS active_count,
    100 * count(*) / (SELECT count(*) FROM paid) AS percentage_of_workforce,
    avg(pay) AS avg_salary_zar,
    avg(tenure_years)::DOUBLE AS avg_tenure_years
FROM paid
GROUP BY CUBE (department, location, status)
HAVING count(*) > 0
