-- Every value of the current export as text, with its column's name.
SELECT *, field_name NOT IN ('salary', 'hire_date', 'ingestion_timestamp') AS is_text
FROM (
    SELECT
        salary,
        unnest([
            'employee_id', 'first_name', 'last_name', 'email', 'department', 'job_title', 'location', 'status',
            'salary', 'hire_date', 'ingestion_timestamp'
        ]) AS field_name,
        unnest([
            employee_id, first_name, last_name, email, department, job_title, location, status,
            if(salary = 0, '0', salary::VARCHAR), hire_date::VARCHAR, epoch_us(ingestion_timestamp)::VARCHAR
        ]) AS field_value
    FROM bronze_employees
)
