SELECT
    employee_id,
    job_title,
    salary,
    median_salary,
    median(abs(pay - median_salary)) OVER (PARTITION BY job_title) AS median_deviation,
    (pay - median_salary) / nullif(median_deviation, 0) AS score
FROM (SELECT *, median(pay) OVER (PARTITION BY job_title) AS median_salary FROM {{paid_rows}})
QUALIFY median_deviation > 0 AND abs(pay - median_salary) > 6 * median_deviation
