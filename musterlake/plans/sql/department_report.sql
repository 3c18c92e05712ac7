WITH silver AS {{silver_rows($rows)}}
SELECT
    label AS department, employee_count, active_count, inactive_count, retention_rate_pct,
    avg_salary_zar, min_salary_zar, max_salary_zar, avg_tenure_years, report_generated_at
FROM {{report_figures(silver)}}
WHERE report = 'department'
