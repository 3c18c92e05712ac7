SELECT rule, action, count(*) FILTER (passes) AS passed, count(*) FILTER (NOT passes) AS failed
FROM {{rule_actions}}
LEFT JOIN (UNPIVOT {{quality_flags}} ON COLUMNS(* EXCLUDE (employee_id)) INTO NAME rule VALUE passes) USING (rule)
GROUP BY rule, action
