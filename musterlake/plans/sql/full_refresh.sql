WITH silver AS {{silver_employees}}
SELECT
    'bronze_employees' AS table_name, 'bronze' AS layer, NULL AS report_type,
    count(*) AS row_count, count(*) AS employees_covered
FROM bronze_employees
UNION ALL
SELECT 'employees_silver_mv', 'silver', NULL, count(*), count(*) FROM silver
UNION ALL
SELECT 'quality_summary_report', 'gold', 'executive_summary', 1, count(*) FROM silver
UNION ALL
SELECT 'quality_by_department', 'gold', 'department_analysis', count(DISTINCT department), count(*) FROM silver
UNION ALL
SELECT 'quality_salary_distribution', 'gold', 'compensation_analysis', count(DISTINCT salary_band), count(*) FROM silver
UNION ALL
SELECT 'quality_tenure_distribution', 'gold', 'tenure_analysis', count(DISTINCT tenure_category), count(*) FROM silver
UNION ALL
SELECT 'quality_employment_status', 'gold', 'status_monitoring', count(DISTINCT status), count(*) FROM silver
