WITH changes AS {{distinct_changes}},
followed AS (
    SELECT *, unnest(range(date_diff('month', cohort_month, DATE '2026-05-01')))::INTEGER AS months_since
    FROM (
        SELECT employee_id, date_trunc('month', min(made_utc))::DATE AS cohort_month FROM changes GROUP BY employee_id
    )
)
SELECT
    cohort_month,
    months_since,
    count(*) AS cohort_size,
    count(department) AS retained,
    ((20000 * retained + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_pct
FROM (SELECT *, (cohort_month + to_months(months_since + 1))::DATE AS instant FROM followed)
LEFT JOIN {{employed_at_month_starts(changes)}} USING (employee_id, instant)
GROUP BY cohort_month, months_since
