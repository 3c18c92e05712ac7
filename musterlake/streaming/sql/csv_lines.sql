WITH split AS (
    SELECT
        *,
        [
            nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM {{uploaded_lines(csv_drops)}}
    WHERE line_number > 1
)
SELECT
    *,
    regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){10}')
        AND (fields[7] IS NULL OR regexp_full_match(fields[7], '[+-]?(\d+\.?\d*|\.\d+)'))
        AND fields[8] IS NOT DISTINCT FROM try_cast(fields[8] AS DATE)::VARCHAR
        AND ifnull(len(fields[8]), 10) = 10 AS is_accepted
FROM split
