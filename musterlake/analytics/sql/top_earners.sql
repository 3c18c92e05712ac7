SELECT
    *,
    (rank() OVER (PARTITION BY department ORDER BY salary DESC))::INTEGER AS pay_rank,
    100 * salary::DOUBLE / sum(salary::DOUBLE) OVER (PARTITION BY department) AS payroll_share_pct
FROM (SELECT department, employee_id, max(salary) AS salary FROM {{paid_rows}} WHERE is_active GROUP BY ALL)
QUALIFY pay_rank <= 10
