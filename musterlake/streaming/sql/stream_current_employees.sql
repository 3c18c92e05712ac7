WITH counting AS (
    SELECT *
    FROM {{distinct_changes}}
    WHERE change_type = 'delete'
        OR ((first_name || last_name) IS NOT NULL AND salary > 0 AND hire_date <= DATE '2026-05-03')
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT employee_id, change_id, full_name, email, department, salary, hire_date, status, is_active
FROM {{enriched_rows(counting)}}
JOIN (SELECT employee_id, change_id FROM counting WHERE change_type <> 'delete') USING (employee_id)
