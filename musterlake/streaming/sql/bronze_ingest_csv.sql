SELECT
    fields[1] AS employee_id,
    fields[2] AS first_name,
    fields[3] AS last_name,
    fields[4] AS email,
    fields[5] AS department,
    fields[6] AS job_title,
    try_cast(fields[7] AS DOUBLE) AS salary,
    try_cast(fields[8] AS DATE) AS hire_date,
    fields[9] AS location,
    fields[10] AS status,
    landed_at AS ingestion_timestamp,
    file_name AS source_file
FROM {{csv_lines}}
WHERE is_accepted
