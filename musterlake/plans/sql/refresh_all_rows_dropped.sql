SELECT
    1 AS run_no, total_employees AS silver_rows, total_employees, retention_rate_pct,
    avg_salary_zar, avg_tenure_years, total_departments AS department_rows
FROM {{gold_summary}}
UNION ALL
SELECT 2, 0, 0, NULL, 0.00, 0.00, 0
