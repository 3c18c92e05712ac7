WITH rules AS (
    SELECT
        quality_rules.*,
        ifnull(
            CASE
                WHEN check_kind = 'not_null' THEN column_type IS NOT NULL
                WHEN check_kind = 'range' THEN column_type = 'DOUBLE'
                WHEN check_kind IN ('length', 'like', 'one_of') THEN column_type = 'VARCHAR'
            END,
            false
        ) AS usable
    FROM quality_rules
    LEFT JOIN (DESCRIBE bronze_employees) ON column_name = field_name
),
judged AS (
    SELECT
        rule_name,
        on_violation,
        usable,
        is_text IS NOT NULL AS is_row,
        if(check_kind = 'range', salary, length(field_value)) AS measure,
        field_value IS NOT NULL AND CASE check_kind
            WHEN 'not_null' THEN true
            WHEN 'like' THEN field_value LIKE like_pattern
            WHEN 'one_of' THEN list_contains(allowed_values, field_value)
            ELSE (low_bound IS NULL OR measure >= low_bound) AND (high_bound IS NULL OR measure <= high_bound)
        END AS passes
    FROM rules
    LEFT JOIN {{column_values}} USING (field_name)
)
SELECT
    rule_name,
    on_violation,
    usable,
    if(usable, count(*) FILTER (passes), NULL) AS passed,
    if(usable, count(*) FILTER (is_row AND passes IS NOT true), NULL) AS failed
FROM judged
GROUP BY rule_name, on_violation, usable
