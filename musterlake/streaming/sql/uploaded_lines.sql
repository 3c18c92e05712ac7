-- The non-empty lines of archived files, numbered from 1.
SELECT *
FROM (
    SELECT file_name, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT file_name, landed_at, regexp_split_to_array(file_text, '\r?\n') AS lines FROM $rows)
)
WHERE line <> ''
