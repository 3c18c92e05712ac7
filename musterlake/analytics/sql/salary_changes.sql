SELECT
    employee_id,
    change_id,
    changed_at,
    lag(salary) OVER own AS old_salary,
    salary AS new_salary,
    100 * (new_salary - old_salary) / old_salary AS change_pct,
    (band - lag(band) OVER own)::INTEGER AS band_step,
    job_title IS DISTINCT FROM lag(job_title) OVER own AS title_changed
FROM (SELECT *, len([b FOR b IN [400000, 700000, 1000000, 1300000] IF salary >= b]) AS band FROM {{distinct_changes}})
WHERE change_type <> 'delete' AND isfinite(salary) AND salary > 0
WINDOW own AS (PARTITION BY employee_id ORDER BY changed_at, change_id)
QUALIFY old_salary <> new_salary
