WITH synthetic AS {{bronze_generate}}
SELECT * FROM {{salary_report(synthetic)}}
