WITH changes AS (
    SELECT
        *,
        change_type <> 'delete' AND lower(status) IS NOT DISTINCT FROM 'on leave' AS on_leave,
        row_number() OVER (PARTITION BY employee_id ORDER BY changed_at, change_id) AS place
    FROM {{distinct_changes}}
),
starts AS (FROM changes QUALIFY on_leave AND NOT lag(on_leave, 1, false) OVER (PARTITION BY employee_id ORDER BY place))
SELECT
    starts.employee_id,
    starts.change_id AS start_change_id,
    starts.department,
    starts.changed_at AS started_at,
    ends.changed_at AS ended_at,
    ends.status AS next_status,
    greatest(ifnull(ends.made_utc::DATE, DATE '2026-05-03') - starts.made_utc::DATE, 0)::INTEGER AS leave_days
FROM starts
ASOF LEFT JOIN (FROM changes WHERE NOT on_leave) AS ends
    ON starts.employee_id = ends.employee_id AND starts.place < ends.place
