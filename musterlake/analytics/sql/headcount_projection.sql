WITH RECURSIVE changes AS {{distinct_changes}},
employed AS {{employed_at_month_starts(changes)}},
people AS MATERIALIZED (
    SELECT at_start, at_end
    FROM (SELECT employee_id, department AS at_start FROM employed WHERE instant = DATE '2025-05-01')
    FULL JOIN (SELECT employee_id, department AS at_end FROM employed WHERE instant = DATE '2026-05-01')
        USING (employee_id)
),
departments AS MATERIALIZED (
    SELECT
        department,
        count(*) FILTER (department = at_start) AS opening,
        count(*) FILTER (department = at_end) AS closing,
        count(*) FILTER (at_start IS NULL) AS intake
    FROM (SELECT *, unnest(list_distinct([at_start, at_end])) AS department FROM people)
    GROUP BY department
),
rates AS MATERIALIZED (
    SELECT
        a.department AS origin,
        b.department AS target,
        b.intake,
        if(a.opening = 0, (origin = target)::DOUBLE, ifnull(moved, 0) / a.opening) AS rate
    FROM departments AS a
    CROSS JOIN departments AS b
    LEFT JOIN (SELECT *, count(*) AS moved FROM people GROUP BY ALL)
        ON at_start = a.department AND at_end = b.department
),
projection(department, years_ahead, headcount) AS (
    SELECT department, 0, closing::DOUBLE FROM departments
    UNION ALL
    SELECT target, years_ahead + 1, intake + sum(headcount * rate)
    FROM projection
    JOIN rates ON origin = department
    WHERE years_ahead < 10
    GROUP BY target, years_ahead, intake
)
SELECT * FROM projection
