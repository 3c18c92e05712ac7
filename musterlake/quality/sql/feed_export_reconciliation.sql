WITH feed AS {{last_changes}},
exported AS (SELECT employee_id, count(*) AS n FROM bronze_employees WHERE employee_id <> '' GROUP BY employee_id),
agreed AS (
    SELECT * EXCLUDE (change_id, changed_at) FROM {{employee_upsert}}
    INTERSECT
    SELECT * EXCLUDE (ingestion_timestamp) FROM bronze_employees
)
SELECT
    employee_id,
    CASE WHEN n IS NULL THEN 'only_feed' WHEN change_type <> 'delete' THEN 'differs' ELSE 'only_export' END AS finding,
    ifnull(n, 0) AS export_rows,
    change_id AS last_change_id
FROM feed
FULL JOIN exported USING (employee_id)
WHERE (change_type <> 'delete' OR n > 0) AND employee_id NOT IN (SELECT employee_id FROM agreed)
