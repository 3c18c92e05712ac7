WITH runs AS {{export_sizes}}
SELECT
    runs.export_date,
    runs.input_rows,
    runs.bad_id_rows,
    if(runs.bad_id_rows > 0, 'failed', 'published') AS outcome,
    served.export_date AS served_export_date,
    served.silver_rows,
    served.active_employees
FROM runs
ASOF LEFT JOIN (FROM runs WHERE bad_id_rows = 0) AS served ON runs.export_date >= served.export_date
