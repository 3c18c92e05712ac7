SELECT * FROM {{silver_rows(bronze_employees)}}
