WITH months AS (
    SELECT month_start::DATE AS month_start, month_start + INTERVAL 1 MONTH AS cutoff
    FROM generate_series(DATE '2024-05-01', DATE '2026-04-01', INTERVAL 1 MONTH) AS series(month_start)
),
judged AS (
    SELECT
        month_start,
        ifnull(last(is_employed ORDER BY changed_at, change_id), false) AS in_final,
        ifnull(last(is_employed ORDER BY changed_at, change_id) FILTER (arrived_utc < cutoff), false) AS in_reported
    FROM months
    LEFT JOIN {{distinct_changes}} ON made_utc < cutoff
    GROUP BY month_start, employee_id
)
SELECT
    month_start,
    count(*) FILTER (in_reported) AS reported_headcount,
    count(*) FILTER (in_final) AS final_headcount,
    count(*) FILTER (in_final AND NOT in_reported) AS missed,
    count(*) FILTER (in_reported AND NOT in_final) AS overcounted
FROM judged
GROUP BY month_start
