-- Enriched rows that pass the drop rules.
SELECT *
FROM {{enriched_rows($rows)}}
WHERE full_name IS NOT NULL AND salary > 0 AND hire_date <= DATE '2026-05-03'
