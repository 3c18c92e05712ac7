WITH silver AS {{silver_employees}}
SELECT
    employee_count AS total_employees,
    active_count AS active_employees,
    inactive_count AS inactive_employees,
    retention_rate_pct, avg_salary_zar, avg_tenure_years, total_departments, total_locations, report_generated_at
FROM {{report_figures(silver)}}
WHERE report = 'summary'
UNION ALL
SELECT 0, 0, 0, NULL, 0.00, 0.00, 0, 0, TIMESTAMPTZ '2026-05-03 00:00:00+00'
WHERE NOT EXISTS (FROM silver)
