WITH quarters AS (
    SELECT
        date_trunc('quarter', make_timestamp(epoch_us(bronze_ingestion_timestamp)))::DATE AS quarter_start,
        count(*) AS input_rows,
        count(*) FILTER (ifnull(employee_id, '') = '') AS bad_id_rows,
        count(*) FILTER (full_name IS NOT NULL AND salary > 0 AND hire_date <= DATE '2026-05-03') AS kept_rows
    FROM {{enriched_rows(employee_feed)}}
    GROUP BY quarter_start
),
stopping AS (SELECT min(quarter_start) AS stop FROM quarters WHERE bad_id_rows > 0)
SELECT
    quarter_start,
    input_rows,
    bad_id_rows,
    CASE
        WHEN quarter_start = stop THEN 'failed'
        WHEN quarter_start > stop THEN 'not_reached'
        ELSE 'published'
    END AS outcome,
    if(outcome = 'published', kept_rows, 0) AS silver_rows
FROM quarters, stopping
