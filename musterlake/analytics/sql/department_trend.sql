WITH kept AS (
    SELECT
        export_date,
        ifnull(department, 'Unknown') AS department,
        lower(status) = 'active' AS is_active,
        ifnull(try_cast(salary AS FLOAT)::DOUBLE, 'inf') AS pay,
        (800 * (export_date - hire_date) + 1461) // 2922 AS tenure_hundredths
    FROM employee_exports
    WHERE (first_name || last_name) IS NOT NULL AND salary > 0 AND hire_date <= export_date
)
SELECT
    export_date,
    department,
    count(*) AS employee_count,
    count(*) FILTER (is_active) AS active_count,
    ((20000 * active_count + employee_count) // (2 * employee_count) * 0.01)::DECIMAL(5, 2) AS retention_rate_pct,
    try_cast(avg(pay)::VARCHAR AS DECIMAL(15, 2)) AS avg_salary_zar,
    (
        (((20000 * sum(tenure_hundredths) + employee_count) // (2 * employee_count) + 5000) // 10000)::BIGINT * 0.01
    )::DECIMAL(10, 2) AS avg_tenure_years
FROM kept
GROUP BY export_date, department
