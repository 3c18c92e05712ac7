WITH field_values AS (
    SELECT
        later_date,
        is_later,
        unnest(['department', 'job_title', 'location', 'status', 'salary_band']) AS field_name,
        unnest([
            department, job_title, location, status,
            if(salary <> 0, len([b FOR b IN [400000, 700000, 1000000, 1300000] IF salary >= b])::VARCHAR, NULL)
        ]) AS field_value
    FROM {{compared_exports}}
),
shares AS (
    SELECT
        later_date,
        field_name,
        count(*) FILTER (NOT is_later) / sum(count(*) FILTER (NOT is_later)) OVER whole AS earlier,
        count(*) FILTER (is_later) / sum(count(*) FILTER (is_later)) OVER whole AS later
    FROM field_values
    GROUP BY later_date, field_name, field_value
    WINDOW whole AS (PARTITION BY later_date, field_name)
)
SELECT
    later_date AS export_date,
    field_name,
    sum(abs(later - earlier)) / 2 AS distance,
    count(*) FILTER (earlier = 0) AS new_values,
    count(*) FILTER (later = 0) AS lost_values
FROM shares
GROUP BY later_date, field_name
