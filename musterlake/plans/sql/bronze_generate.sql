WITH salted AS (
    SELECT k, salt, salt || '_' || k AS text
    FROM (
        SELECT k, unnest(['fname', 'lname', 'dept', 'job', 'loc', 'salary', 'hire', 'status']) AS salt
        FROM (SELECT row_number() OVER () AS k FROM bronze_employees)
    )
),
draws AS (SELECT k, map_from_entries(list((salt, abs(hashed)))) AS d FROM {{murmur3_hashes(salted)}} GROUP BY k),
-- The lists that synthetic employees are drawn from.
vocabulary AS (
    SELECT
        string_split(
            'Amahle Andile Anika Ayanda Boitumelo Dineo Farouk Hendrik Imani Karabo Katlego Khanyi '
            || 'Lesedi Lwazi Marike Neo Olwethu Pieter Priya Refilwe Sanele Tumelo Vusi Yolanda', ' '
        ) AS first_names,
        string_split(
            'Adams Baloyi Botha Chauke Coetzee Daniels Govender Gumede Hlongwane Jacobs Kekana Langa '
            || 'Maluleke Mkhize Modise Motaung Mudau Nel Ntuli Pillay Sebola Tau Venter Xaba', ' '
        ) AS last_names,
        ['Engineering', 'Sales', 'Marketing', 'HR', 'Finance', 'Operations', 'IT', 'Customer Support'] AS departments,
        ['Manager', 'Senior Analyst', 'Analyst', 'Coordinator', 'Specialist', 'Director', 'Associate', 'Lead'] AS jobs,
        [
            'Johannesburg', 'Cape Town', 'Durban', 'Pretoria',
            'Port Elizabeth', 'Bloemfontein', 'East London', 'Polokwane'
        ] AS locations
)
SELECT
    printf('EMP%05d', k) AS employee_id,
    first_names[1 + d['fname'] % 24] AS first_name,
    last_names[1 + d['lname'] % 24] AS last_name,
    printf('employee%d@company.com', k) AS email,
    departments[1 + d['dept'] % 8] AS department,
    jobs[1 + d['job'] % 8] AS job_title,
    (300000 + d['salary'] % 1200000)::DOUBLE AS salary,
    DATE '2020-01-01' + (d['hire'] % 1800)::INTEGER AS hire_date,
    locations[1 + d['loc'] % 8] AS location,
    if(d['status'] % 100 < 80, 'Active', 'On Leave') AS status,
    TIMESTAMPTZ '2026-05-03 00:00:00+00' AS ingestion_timestamp
FROM draws, vocabulary
