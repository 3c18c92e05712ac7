WITH silver AS {{silver_rows($rows)}}
SELECT
    label AS salary_band, employee_count, active_count, percentage_of_workforce,
    avg_salary_zar, avg_tenure_years, report_generated_at
FROM {{report_figures(silver)}}
WHERE report = 'salary'
