SELECT
    moment,
    unnest(['silver', 'summary', 'department', 'salary', 'tenure', 'status']) AS dataset,
    if(
        moment = 'stopped',
        (SELECT ifnull(arg_min(silver_rows, export_date), 0) FROM {{export_sizes}}),
        (SELECT count(*) FROM {{silver_employees}})
    ) AS employees_covered
FROM (VALUES ('stopped'), ('resumed'), ('rerun')) AS moments(moment)
