SELECT
    date_trunc('week', make_timestamp(epoch_us(changed_at)))::DATE AS week_start,
    ifnull(department, 'Unknown') AS department,
    count(*) FILTER (NOT is_late AND change_type = 'insert') AS inserts,
    count(*) FILTER (NOT is_late AND change_type = 'update') AS updates,
    count(*) FILTER (NOT is_late AND change_type = 'delete') AS deletes,
    count(*) FILTER (is_late) AS late_changes
FROM (
    SELECT DISTINCT ON (change_id) *, epoch_us(ingestion_timestamp) - epoch_us(changed_at) > 168 * 3600000000 AS is_late
    FROM employee_feed
)
GROUP BY 1, 2
