WITH changes AS {{distinct_changes}},
employed AS {{employed_at_month_starts(changes)}},
both_ends AS (
    SELECT month_start, at_start, at_end, unnest(list_distinct([at_start, at_end])) AS department
    FROM (SELECT instant AS month_start, employee_id, department AS at_start FROM employed)
    FULL JOIN (
        SELECT (instant - INTERVAL 1 MONTH)::DATE AS month_start, employee_id, department AS at_end FROM employed
    ) USING (month_start, employee_id)
)
SELECT
    month_start,
    department,
    count(*) FILTER (department = at_start) AS opening,
    count(*) FILTER (at_start IS NULL) AS joiners,
    count(*) FILTER (department <> at_start) AS transfers_in,
    count(*) FILTER (at_end IS NULL) AS leavers,
    count(*) FILTER (department <> at_end) AS transfers_out,
    count(*) FILTER (department = at_end) AS closing,
    ((40000 * leavers + opening + closing) // (2 * (opening + closing)) * 0.01)::DECIMAL(5, 2) AS turnover_pct
FROM both_ends
WHERE month_start BETWEEN DATE '2024-05-01' AND DATE '2026-04-01'
GROUP BY month_start, department
