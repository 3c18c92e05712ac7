-- Export rows, once for each comparison of successive exports in which they take part.
SELECT later_date, export_date = later_date AS is_later, employee_exports.*
FROM employee_exports
JOIN (
    SELECT export_date AS later_date, lag(export_date) OVER (ORDER BY export_date) AS earlier_date
    FROM (SELECT DISTINCT export_date FROM employee_exports)
) ON earlier_date IS NOT NULL AND export_date IN (earlier_date, later_date)
