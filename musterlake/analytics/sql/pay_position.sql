SELECT
    employee_id,
    job_title,
    salary,
    pay / median(pay) OVER (PARTITION BY job_title) AS pay_ratio,
    100 * cume_dist() OVER (ORDER BY pay) AS workforce_percentile
FROM {{paid_rows}}
