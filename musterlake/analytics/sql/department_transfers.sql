SELECT
    from_department,
    to_department,
    count(*) AS moves,
    count(DISTINCT employee_id) AS employees,
    max(changed_at) AS last_moved_at
FROM (
    SELECT
        *,
        lower(trim(department, ' ')) AS to_department,
        lag(to_department) OVER (PARTITION BY employee_id ORDER BY changed_at, change_id) AS from_department
    FROM {{distinct_changes}}
    WHERE change_type <> 'delete' AND to_department NOT IN ('', 'unknown')
)
WHERE from_department <> to_department
GROUP BY from_department, to_department
