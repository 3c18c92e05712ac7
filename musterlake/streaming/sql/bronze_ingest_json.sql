SELECT
    object ->> 'employee_id' AS employee_id,
    object ->> 'first_name' AS first_name,
    object ->> 'last_name' AS last_name,
    object ->> 'email' AS email,
    object ->> 'department' AS department,
    object ->> 'job_title' AS job_title,
    try_cast(object ->> 'salary' AS DOUBLE) AS salary,
    try_cast(hired AS DATE) AS hire_date,
    object ->> 'location' AS location,
    object ->> 'status' AS status,
    landed_at AS ingestion_timestamp,
    file_name AS source_file
FROM {{json_lines}}
WHERE is_accepted
