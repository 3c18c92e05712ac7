-- Each change that has an id, once. The two extra times are in UTC, whatever the session's time zone.
SELECT DISTINCT ON (change_id)
    *,
    make_timestamp(epoch_us(changed_at)) AS made_utc,
    make_timestamp(epoch_us(ingestion_timestamp)) AS arrived_utc,
    change_type <> 'delete' AND lower(status) IS DISTINCT FROM 'terminated' AS is_employed
FROM employee_feed
WHERE employee_id <> ''
