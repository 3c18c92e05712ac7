WITH RECURSIVE uses AS (
    SELECT DISTINCT employee_id, lower(trim(email, ' ')) AS address FROM employee_feed WHERE employee_id <> ''
),
personal AS (
    FROM uses WHERE regexp_matches(address, '(?s)@.*\.') QUALIFY count(*) OVER (PARTITION BY address) <= 5
),
links AS (SELECT a.employee_id AS one, b.employee_id AS other FROM personal AS a JOIN personal AS b USING (address)),
reach(employee_id, reached) AS (
    SELECT employee_id, employee_id FROM uses
    UNION
    SELECT employee_id, other FROM reach JOIN links ON one = reached
)
SELECT employee_id, min(reached) AS person_id, count(*) AS id_count
FROM reach
GROUP BY employee_id
