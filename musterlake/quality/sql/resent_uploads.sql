WITH uploads AS (
    SELECT 'csv' AS file_format, * FROM csv_drops
    JOIN (SELECT file_name, count(*) AS n FROM {{csv_lines}} GROUP BY file_name) USING (file_name)
    UNION ALL
    SELECT 'json', * FROM json_drops
    JOIN (SELECT file_name, count(*) AS n FROM {{json_lines}} GROUP BY file_name) USING (file_name)
)
SELECT
    file_format,
    file_name,
    landed_at,
    first(file_name) OVER same_text AS first_file_name,
    first(landed_at) OVER same_text AS first_landed_at,
    n AS repeated_lines
FROM uploads
WINDOW same_text AS (PARTITION BY file_format, file_text ORDER BY landed_at, file_name)
QUALIFY file_name <> first_file_name
