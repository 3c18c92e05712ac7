-- The ids that the given changes show as employed at the first instant of each month, and their department.
SELECT instant::DATE AS instant, employee_id, ifnull(department, 'Unknown') AS department
FROM (
    SELECT *, unnest(generate_series(date_trunc('month', made_utc), DATE '2026-05-01', INTERVAL 1 MONTH)) AS instant
    FROM $rows
)
WHERE made_utc < instant
QUALIFY row_number() OVER (PARTITION BY instant, employee_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND is_employed
