WITH stored AS (
    SELECT dataset, nullif(lower(trim(employee_id, ' ')), '') AS person
    FROM (
        SELECT 'bronze' AS dataset, employee_id FROM bronze_employees
        UNION ALL SELECT 'silver', employee_id FROM {{silver_employees}}
        UNION ALL SELECT 'history', employee_id FROM {{employee_history}}
        UNION ALL SELECT 'quarantine', employee_id FROM {{quality_quarantine}}
    )
),
requests AS (SELECT request_id, lower(trim(employee_id, ' ')) AS person FROM erasure_requests),
datasets AS (SELECT unnest(['bronze', 'silver', 'history', 'quarantine']) AS dataset),
counted AS (
    SELECT dataset, request_id, count(stored.person) AS rows_before, count(stored.person) AS rows_erased
    FROM (FROM datasets, requests) LEFT JOIN stored USING (dataset, person)
    GROUP BY ALL
    UNION ALL
    SELECT dataset, NULL, count(stored.dataset), count(*) FILTER (person IN (SELECT person FROM requests))
    FROM datasets LEFT JOIN stored USING (dataset)
    GROUP BY dataset
)
SELECT *, rows_before - rows_erased AS rows_after FROM counted
