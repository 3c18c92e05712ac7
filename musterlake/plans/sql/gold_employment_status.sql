WITH silver AS {{silver_employees}}
SELECT
    label AS status, lower(label) = 'active' AS is_active, employee_count, percentage_of_workforce,
    avg_salary_zar, avg_tenure_years, report_generated_at
FROM {{report_figures(silver)}}
WHERE report = 'status'
