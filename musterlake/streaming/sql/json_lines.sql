SELECT
    *,
    object IS NOT NULL
        AND ifnull(json_type(object, 'salary'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND hired IS NOT DISTINCT FROM try_cast(hired AS DATE)::VARCHAR
        AND ifnull(len(hired), 10) = 10 AS is_accepted
FROM (SELECT *, object ->> 'hire_date' AS hired FROM {{json_objects}})
