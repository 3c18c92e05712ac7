WITH peers AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {{paid_rows}} WHERE is_active)
SELECT
    own.employee_id,
    department,
    job_title,
    own.hire_date,
    own.salary,
    count(*) AS better_paid_later_hires,
    max(other.pay - own.pay) AS largest_gap_zar
FROM peers AS own
JOIN peers AS other USING (department, job_title)
WHERE other.hire_date > own.hire_date AND other.pay > own.pay
GROUP BY own.row_id, own.employee_id, department, job_title, own.hire_date, own.salary
