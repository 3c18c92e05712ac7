WITH dated AS (SELECT *, (changed_at AT TIME ZONE 'UTC')::DATE AS made FROM {{distinct_changes}}),
in_force AS (
    SELECT *, least(lead(made) OVER (PARTITION BY employee_id ORDER BY changed_at, change_id), DATE '2026-05-03') AS ends
    FROM dated
),
days AS (
    SELECT
        employee_id, department, status, hire_date,
        if(isfinite(salary) AND salary > 0, salary / 365.25, NULL) AS cost,
        made + unnest(range(ends - made))::INT AS day
    FROM in_force
    WHERE change_type <> 'delete' AND lower(status) IS DISTINCT FROM 'terminated'
)
SELECT
    date_trunc('month', day)::DATE AS month_start,
    coalesce(department, 'Unknown') AS department,
    count(DISTINCT employee_id) AS employees,
    count(*) AS employee_days,
    count(*) - count(cost) AS unpriced_days,
    coalesce(sum(cost), 0) AS payroll_zar,
    coalesce(sum(cost) FILTER (lower(status) = 'on leave'), 0) AS leave_payroll_zar
FROM days
WHERE (hire_date > day) IS NOT true
GROUP BY ALL
