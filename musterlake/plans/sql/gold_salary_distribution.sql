SELECT * FROM {{salary_report(bronze_employees)}}
