SELECT
    department,
    band AS salary_band,
    count(*) FILTER (is_own AND tenure_category = 'Entry Level') AS entry_count,
    count(*) FILTER (is_own AND tenure_category = 'Mid Level') AS mid_count,
    count(*) FILTER (is_own AND tenure_category = 'Senior Level') AS senior_count,
    ((20000 * count(*) FILTER (is_own) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS percentage_of_department
FROM (
    SELECT department, tenure_category, band, band = salary_band AS is_own
    FROM {{silver_employees}},
        -- The labels of the pay bands.
        unnest([
            'Entry Level (< R400k)', 'Mid Level (R400k-R700k)', 'Senior (R700k-R1M)',
            'Executive (R1M-R1.3M)', 'C-Suite (>= R1.3M)'
        ]) AS bands(band)
)
GROUP BY department, band
