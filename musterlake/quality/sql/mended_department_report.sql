WITH usual AS (
    SELECT map_from_entries(list((field_name || '=' || spelling, usual_spelling))) AS of FROM {{label_variants}}
),
mended AS (
    SELECT DISTINCT bronze_employees.* REPLACE (
        if(trim(department, ' ') <> '', ifnull(of['department=' || department], department), NULL) AS department,
        if(trim(job_title, ' ') <> '', ifnull(of['job_title=' || job_title], job_title), NULL) AS job_title,
        if(trim(location, ' ') <> '', ifnull(of['location=' || location], location), NULL) AS location,
        if(trim(status, ' ') <> '', ifnull(of['status=' || status], status), NULL) AS status,
        NULL AS ingestion_timestamp
    )
    FROM bronze_employees, usual
)
SELECT * FROM {{department_report(mended)}}
