WITH records AS (SELECT *, export_date AS as_of FROM employee_exports)
SELECT
    as_of AS export_date,
    rule,
    action,
    count(*) FILTER (passes) AS passed,
    count(*) FILTER (NOT passes) AS failed,
    ((20000 * failed + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS failed_pct,
    lag(failed_pct) OVER (PARTITION BY rule ORDER BY as_of) AS previous_failed_pct
FROM (UNPIVOT {{rule_flags(records)}} ON COLUMNS(* EXCLUDE (as_of, employee_id)) INTO NAME rule VALUE passes)
JOIN {{rule_actions}} USING (rule)
GROUP BY as_of, rule, action
