SELECT
    *,
    concat_ws(
        ',',
        if(employee_id <> '', NULL, 'valid_employee_id'),
        if((first_name || last_name) IS NOT NULL, NULL, 'valid_name'),
        if(salary > 0, NULL, 'valid_salary'),
        if(hire_date <= export_date, NULL, 'valid_hire_date')
    ) AS failed_rules,
    if(employee_id <> '', 'drop', 'fail') AS action
FROM employee_exports
WHERE failed_rules <> ''
