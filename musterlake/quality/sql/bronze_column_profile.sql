SELECT
    column_name AS field_name,
    ifnull(max(n) FILTER (field_value IS NULL), 0) AS null_count,
    count(field_value) AS distinct_count,
    ifnull(max(n) FILTER (field_value IS NOT NULL), 0) AS top_count,
    if(column_type = 'VARCHAR', ifnull(sum(n) FILTER (trim(field_value, ' ') = ''), 0), NULL)::BIGINT AS blank_count,
    if(column_type = 'VARCHAR', max(length(field_value)), NULL)::INTEGER AS max_length
FROM (DESCRIBE bronze_employees)
LEFT JOIN (SELECT field_name, field_value, count(*) AS n FROM {{column_values}} GROUP BY ALL)
    ON field_name = column_name
GROUP BY column_name, column_type
