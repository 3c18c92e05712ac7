-- Every report's figures over silver rows, by report and label. Whole-number arithmetic rounds half up exactly.
WITH labelled AS (
    SELECT
        *,
        unnest(['summary', 'department', 'salary', 'tenure', 'status']) AS report,
        unnest(['', department, salary_band, tenure_category, status]) AS label
    FROM $rows
),
totals AS (
    SELECT
        report,
        label,
        count(*) AS n,
        count(*) FILTER (is_active) AS active,
        (SELECT count(*) FROM $rows) AS workforce,
        [avg(salary::DOUBLE), min(salary::DOUBLE), max(salary::DOUBLE)] AS pay,
        (2 * (sum(tenure_years) * 1000000)::HUGEINT + count(*)) // (2 * count(*)) AS tenure_millionths,
        count(DISTINCT department) AS total_departments,
        count(DISTINCT location) AS total_locations
    FROM labelled
    GROUP BY report, label
)
SELECT
    report,
    label,
    n AS employee_count,
    active AS active_count,
    n - active AS inactive_count,
    ((20000 * active + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS retention_rate_pct,
    ((20000 * n + workforce) // (2 * workforce) * 0.01)::DECIMAL(5, 2) AS percentage_of_workforce,
    try_cast(pay[1]::VARCHAR AS DECIMAL(15, 2)) AS avg_salary_zar,
    try_cast(pay[2]::VARCHAR AS DECIMAL(15, 2)) AS min_salary_zar,
    try_cast(pay[3]::VARCHAR AS DECIMAL(15, 2)) AS max_salary_zar,
    (((tenure_millionths + 5000) // 10000)::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_tenure_years,
    total_departments,
    total_locations,
    TIMESTAMPTZ '2026-05-03 00:00:00+00' AS report_generated_at
FROM totals
