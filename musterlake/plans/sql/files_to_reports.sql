WITH landed AS (FROM {{bronze_ingest_csv}} UNION ALL FROM {{bronze_ingest_json}})
SELECT * FROM {{department_report(landed)}}
