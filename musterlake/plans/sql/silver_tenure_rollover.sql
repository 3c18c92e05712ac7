WITH staff AS (
    SELECT
        employee_id,
        hire_date,
        [
            [NULL, 'Entry Level', 'Mid Level', 'Senior Level'][1 + len([d FOR d IN [0, 730, 1825] IF days >= d])]
            FOR days IN [DATE '2026-05-03' - hire_date, DATE '2026-06-03' - hire_date]
        ] AS categories
    FROM {{silver_enrich}}
    WHERE full_name IS NOT NULL AND salary > 0 AND hire_date <= DATE '2026-06-03'
)
SELECT
    employee_id,
    hire_date,
    categories[1] AS old_category,
    categories[2] AS new_category,
    ((800 * (DATE '2026-06-03' - hire_date) + 1461) // 2922 * 0.01)::DECIMAL(10, 2) AS tenure_years
FROM staff
WHERE categories[1] IS DISTINCT FROM categories[2]
