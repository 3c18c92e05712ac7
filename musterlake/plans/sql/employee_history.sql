WITH per_instant AS (
    SELECT *, struct_pack(department, job_title, salary, location, status) AS tracked
    FROM {{distinct_changes}}
    QUALIFY change_id = max(change_id) OVER (PARTITION BY employee_id, changed_at)
),
boundaries AS (
    SELECT *
    FROM per_instant
    WINDOW own AS (PARTITION BY employee_id ORDER BY changed_at)
    QUALIFY change_type = 'delete'
        OR lag(change_type, 1, 'delete') OVER own = 'delete'
        OR lag(tracked) OVER own IS DISTINCT FROM tracked
)
SELECT
    employee_id,
    changed_at AS valid_from,
    lead(changed_at) OVER (PARTITION BY employee_id ORDER BY changed_at) AS valid_to,
    valid_to IS NULL AS is_current,
    department, job_title, salary, location, status
FROM boundaries
QUALIFY change_type <> 'delete'
