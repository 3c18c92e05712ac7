SELECT *, first(spelling) OVER variants AS usual_spelling, first(row_count) OVER variants AS usual_count
FROM (
    SELECT field_name, field_value AS spelling, count(*) AS row_count
    FROM {{column_values}}
    WHERE field_name IN ('department', 'job_title', 'location', 'status') AND field_value IS NOT NULL
    GROUP BY ALL
)
WINDOW variants AS (PARTITION BY field_name, lower(trim(spelling, ' ')) ORDER BY row_count DESC, spelling)
QUALIFY spelling <> usual_spelling
