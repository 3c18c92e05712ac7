WITH roster AS (
    SELECT export_date, history.* EXCLUDE (valid_to, is_current)
    FROM {{employee_history}} AS history
    JOIN (SELECT DISTINCT export_date FROM employee_exports)
        ON (valid_from AT TIME ZONE 'UTC')::DATE <= export_date
        AND ((valid_to AT TIME ZONE 'UTC')::DATE <= export_date) IS NOT true
),
compared AS (
    SELECT
        export_date, employee_id, valid_from, r.department, r.job_title, r.salary, r.location, r.status,
        count(e.employee_id) AS export_rows,
        concat_ws(
            ',',
            if(bool_or(r.department IS DISTINCT FROM e.department), 'department', NULL),
            if(bool_or(r.job_title IS DISTINCT FROM e.job_title), 'job_title', NULL),
            if(bool_or(r.salary IS DISTINCT FROM e.salary), 'salary', NULL),
            if(bool_or(r.location IS DISTINCT FROM e.location), 'location', NULL),
            if(bool_or(r.status IS DISTINCT FROM e.status), 'status', NULL)
        ) AS fields
    FROM roster AS r FULL JOIN (FROM employee_exports WHERE employee_id <> '') AS e USING (export_date, employee_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (fields),
    CASE
        WHEN export_rows = 0 THEN 'only_history'
        WHEN valid_from IS NULL THEN 'only_export'
        WHEN fields = '' THEN 'agrees'
        ELSE 'differs'
    END AS finding,
    if(finding = 'differs', fields, NULL) AS differing_fields
FROM compared
