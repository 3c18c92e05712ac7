SELECT * FROM {{enriched_rows(bronze_employees)}}
