-- Bronze rows cleaned and enriched on the reporting day.
SELECT
    employee_id,
    first_name || ' ' || last_name AS full_name,
    first_name,
    last_name,
    lower(trim(email, ' ')) AS email,
    ifnull(department, 'Unknown') AS department,
    ifnull(job_title, 'Not Specified') AS job_title,
    ifnull(location, 'Unknown') AS location,
    ifnull(try_cast(pay AS FLOAT), sign(pay) * 'inf'::FLOAT) AS salary,
    if(pay = 0, 'Not Specified', bands[1 + len([b FOR b IN band_starts IF pay >= b])]) AS salary_band,
    hire_date,
    ((800 * greatest(days, 0) + 1461) // 2922 * 0.01)::DECIMAL(10, 2) AS tenure_years,
    categories[3 - len([c FOR c IN category_starts IF days < c])] AS tenure_category,
    ifnull(status, 'Unknown') AS status,
    lower(status) IS NOT DISTINCT FROM 'active' AS is_active,
    ingestion_timestamp AS bronze_ingestion_timestamp,
    TIMESTAMPTZ '2026-05-03 00:00:00+00' AS silver_processed_timestamp
FROM (
    SELECT
        *,
        ifnull(salary, 0) AS pay,
        DATE '2026-05-03' - hire_date AS days,
        -- The labels of the pay bands and tenure categories, and where each next one starts.
        [
            'Entry Level (< R400k)', 'Mid Level (R400k-R700k)', 'Senior (R700k-R1M)',
            'Executive (R1M-R1.3M)', 'C-Suite (>= R1.3M)'
        ] AS bands,
        [400000, 700000, 1000000, 1300000] AS band_starts,
        ['Entry Level', 'Mid Level', 'Senior Level'] AS categories,
        [730, 1825] AS category_starts
    FROM $rows
)
