WITH changes AS (
    SELECT
        change_id,
        make_timestamp(epoch_us(ingestion_timestamp))::DATE AS load_date,
        (epoch_us(ingestion_timestamp) - epoch_us(changed_at)) / 1e6 AS delay,
        count(*) AS deliveries
    FROM employee_feed
    GROUP BY ALL
),
days AS (
    SELECT
        load_date,
        ifnull(sum(deliveries), 0)::BIGINT AS row_count,
        count(change_id) AS change_count,
        median(delay) AS median_delay_seconds,
        max(delay) AS max_delay_seconds
    FROM (
        SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date FROM changes
    )
    LEFT JOIN changes USING (load_date)
    GROUP BY load_date
)
SELECT
    *,
    if(count(*) OVER earlier = 28, median(change_count::DOUBLE) OVER earlier, NULL) AS usual_changes,
    CASE
        WHEN change_count < usual_changes / 2 THEN 'low'
        WHEN change_count > usual_changes * 2 THEN 'high'
        ELSE 'none'
    END AS alert
FROM days
WINDOW earlier AS (ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
