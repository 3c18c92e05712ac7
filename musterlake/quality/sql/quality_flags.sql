WITH records AS (SELECT *, DATE '2026-05-03' AS as_of FROM bronze_employees)
SELECT * EXCLUDE (as_of) FROM {{rule_flags(records)}}
