WITH records AS (
    SELECT *, make_timestamp(epoch_us(ingestion_timestamp))::DATE AS as_of
    FROM employee_feed
    WHERE change_type <> 'delete'
)
SELECT as_of AS load_date, rule, action, count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS failed
FROM (UNPIVOT {{rule_flags(records)}} ON COLUMNS(* EXCLUDE (as_of, employee_id)) INTO NAME rule VALUE passes)
JOIN {{rule_actions}} USING (rule)
GROUP BY as_of, rule, action
