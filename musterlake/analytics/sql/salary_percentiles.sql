SELECT
    job_title,
    location,
    count(*) AS employee_count,
    quantile_cont(pay, 0.10) AS p10,
    quantile_cont(pay, 0.25) AS p25,
    quantile_cont(pay, 0.50) AS p50,
    quantile_cont(pay, 0.75) AS p75,
    quantile_cont(pay, 0.90) AS p90
FROM {{paid_rows}}
GROUP BY job_title, ROLLUP (location)
