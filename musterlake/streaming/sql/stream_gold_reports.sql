WITH silver AS {{silver_employees}}
SELECT report, label, employee_count, active_count, percentage_of_workforce, avg_salary_zar, avg_tenure_years
FROM {{report_figures(silver)}}
WHERE report <> 'summary'
