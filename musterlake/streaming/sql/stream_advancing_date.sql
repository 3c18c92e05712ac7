WITH feed AS (SELECT *, (ingestion_timestamp AT TIME ZONE 'UTC')::DATE AS arrived FROM employee_feed),
batch_days AS (SELECT max(arrived) AS as_of_date FROM feed GROUP BY date_trunc('quarter', arrived)),
days AS (FROM batch_days UNION ALL SELECT max(as_of_date) + 1 FROM batch_days HAVING count(*) > 0),
last_counting AS (
    SELECT as_of_date, change_type, status, as_of_date - hire_date AS served
    FROM days JOIN feed ON arrived <= as_of_date
    WHERE employee_id <> ''
        AND (change_type = 'delete' OR (first_name || last_name) IS NOT NULL AND salary > 0 AND hire_date <= as_of_date)
    QUALIFY row_number() OVER (PARTITION BY as_of_date, employee_id ORDER BY changed_at DESC, change_id DESC) = 1
),
counted AS (
    SELECT
        as_of_date,
        count(served) AS total_employees,
        count(*) FILTER (lower(status) = 'active') AS active_employees,
        count(*) FILTER (served < 730) AS entry_count,
        count(*) FILTER (served BETWEEN 730 AND 1824) AS mid_count,
        count(*) FILTER (served >= 1825) AS senior_count,
        sum((800 * served + 1461) // 2922) AS hundredths
    FROM days LEFT JOIN (FROM last_counting WHERE change_type <> 'delete') USING (as_of_date)
    GROUP BY as_of_date
)
SELECT
    * EXCLUDE (hundredths),
    (coalesce(((20000 * hundredths + total_employees) // (2 * total_employees) + 5000) // 10000, 0)::BIGINT * 0.01)
        ::DECIMAL(10, 2) AS avg_tenure_years
FROM counted
