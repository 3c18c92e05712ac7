SELECT
    as_of_date,
    count(hire_date) AS total_employees,
    count(*) FILTER (is_active) AS active_employees,
    count(*) FILTER (as_of_date - hire_date < 730) AS entry_count,
    count(*) FILTER (as_of_date - hire_date BETWEEN 730 AND 1824) AS mid_count,
    count(*) FILTER (as_of_date - hire_date >= 1825) AS senior_count,
    ifnull(avg(pay), 0) AS avg_salary_zar,
    count(DISTINCT department) AS total_departments,
    count(DISTINCT location) AS total_locations
FROM (SELECT last_day(month_start) AS as_of_date FROM {{trend_months}})
LEFT JOIN {{paid_rows}} ON hire_date <= as_of_date
GROUP BY as_of_date
