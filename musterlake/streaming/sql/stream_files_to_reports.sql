WITH landed AS (FROM {{bronze_ingest_csv}} UNION ALL FROM {{bronze_ingest_json}}),
silver AS {{silver_rows(landed)}}
SELECT report AS dataset, if(report = 'summary', 'all', label) AS label, employee_count, avg_salary_zar, avg_tenure_years
FROM {{report_figures(silver)}}
UNION ALL SELECT 'summary', 'all', 0, 0.00, 0.00 WHERE NOT EXISTS (FROM silver)
UNION ALL SELECT 'bronze', 'all', count(*), NULL, NULL FROM landed
UNION ALL SELECT 'silver', 'all', count(*), NULL, NULL FROM silver
