SELECT unnest(rules) AS rule, action
FROM (
    VALUES
        ('fail', ['valid_employee_id']),
        ('drop', ['valid_name', 'valid_department', 'valid_salary', 'valid_hire_date', 'valid_location']),
        ('warn', ['valid_email_format', 'reasonable_salary_range'])
) AS actions(action, rules)
