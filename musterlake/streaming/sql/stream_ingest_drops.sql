SELECT
    file_format,
    file_name,
    count(*) FILTER (is_accepted) AS accepted_rows,
    count(*) FILTER (NOT is_accepted) AS rejected_rows
FROM (
    SELECT 'csv' AS file_format, file_name, is_accepted FROM {{csv_lines}}
    UNION ALL
    SELECT 'json', file_name, is_accepted FROM {{json_lines}}
)
GROUP BY file_format, file_name
