SELECT
    member.key AS json_key,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(DISTINCT (file_name, line_number)) AS record_count,
    count(DISTINCT file_name) AS file_count,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at,
    json_key IN (
        'employee_id', 'first_name', 'last_name', 'email', 'department',
        'job_title', 'salary', 'hire_date', 'location', 'status'
    ) AS in_schema
FROM {{json_objects}} AS lines, json_each(lines.object) AS member
GROUP BY 1, 2
