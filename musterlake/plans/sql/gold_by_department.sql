SELECT * FROM {{department_report(bronze_employees)}}
