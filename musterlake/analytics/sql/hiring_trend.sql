SELECT
    department,
    month_start,
    count(*) FILTER (date_diff('month', hire_date, month_start) = 0) AS hires,
    count(*) FILTER (date_diff('month', hire_date, month_start) BETWEEN 0 AND 11) AS hires_12m,
    count(*) FILTER (date_diff('month', hire_date, month_start) = 12) AS hires_year_ago,
    100 * (hires - hires_year_ago) / nullif(hires_year_ago, 0) AS growth_pct
FROM {{silver_employees}}, {{trend_months}}
GROUP BY department, month_start
