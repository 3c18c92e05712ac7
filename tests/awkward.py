"""Small synthetic raw tables covering the edge cases that the schemas allow.

They include nulls, duplicates, ties, NaN and infinite salaries, boundary values, timestamps on month boundaries,
non-BMP Unicode text, malformed CSV and JSON lines, and a hot key with a third of all rows.
"""

from __future__ import annotations

import csv
import io
import json
import math
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from musterlake.schemas import EMPLOYEE_FIELDS, RECORD_FIELDS, RULE_SCHEMA
from musterlake.sources.inputs import INPUT_SCHEMAS
from tests.helpers import days_ago, utc_datetime

EDGE_CASE_VALUES = {
    "first_name": [None, "", " ", " Ada ", "ADA", "Ада"],
    "last_name": [
        None,
        "",
        "Quil",
        "Quilll",
        "uill",
        "Qiull",
        " QUILL",
        "Quíll",
        "Qu𝓲ll",
        "Q",
        "Z",
        "x" * 300,
    ],
    "email": [
        None,
        "",
        "@.",
        "a.b@c",
        " Shared@Staff.Example ",
        "\tshared@staff.example",
        " a@b.c",
        "a\n@\n.",
    ],
    "department": [
        None,
        "",
        "Unknown",
        " unknown",
        "billing",
        "Billing ",
        'Risk, "Audit"',
        "ÉTÉ",
        "été",
        "ｚ",
        "𐀀",
    ],
    "job_title": [
        None,
        "",
        "Not Specified",
        "clerk",
        "Clerk ",
        "back\\slash",
        "note " * 600,
    ],
    "salary": [
        None,
        0.0,
        -0.0,
        -1.0,
        0.01,
        249_999.0,
        250_000.0,
        399_999.99,
        400_000.0,
        700_000.0,
        999_999.0,
    ]
    + [
        1_000_000.0,
        1_300_000.0,
        1_234_567.89,
        2_000_000.0,
        2_000_000.05,
        2_000_001.0,
        45_000_000.0,
    ],
    "hire_date": [
        None,
        date(1900, 1, 1),
        date(2099, 12, 31),
        date(2020, 1, 31),
        date(2019, 1, 1),
    ]
    + [
        days_ago(days)
        for days in (-32, -31, -1, 0, 698, 699, 729, 730, 1793, 1794, 1824, 1825)
    ],
    "location": [None, "", "Unknown", "NORTHTOWN", " Northtown"],
    "status": [
        None,
        "",
        "ACTIVE",
        " Active",
        "on leave",
        "On Leave ",
        "TERMINATED",
        " Terminated",
        "Unknown",
    ],
}
EDGE_CASE_IDS = [" ", "emp00001", "EMP00001 ", "EMPｚ", "EMP𐀀"]
EXPORT_DATES = [date(2025, 4, 30), date(2025, 7, 31), date(2025, 10, 31)]
DST_OVERLAP_TIMESTAMPS = [
    utc_datetime(2025, 11, 2, 8, 30),
    utc_datetime(2025, 11, 2, 9, 30),
]
FILE_NAMES = [
    "plain",
    "_hidden",
    ".dot",
    "with space+plus",
    "a/b:c*[1]{2}",
    "100%25.gz",
    "Ü𐀀_" * 30,
    "restored~1~x~",
]

MALFORMED_CSV_LINES = [
    " ",
    ",,,,,,,,,",
    ",,,,,,,,",
    "E1,a,b,c,d,e,1,2020-01-01,f,g,",
    'E1,a"b,b,c,d,e,1,2020-01-01,f,g',
    'E1,"a,b,c,d,e,1,2020-01-01,f,g',
    'E1,"a"x,b,c,d,e,1,2020-01-01,f,g',
    'E1,"""",#b,\\,d\rd,e,"+1.50","",f,g',
    *[
        f"E1,a,b,c,d,e,{salary},2020-01-01,f,g"
        for salary in ("1e5", "NaN", " 1", "1d", "-", "0x10", "١")
    ],
    *[
        f"E1,a,b,c,d,e,1,{hire_date},f,g"
        for hire_date in (
            "2023-02-29",
            "2020-1-1",
            "2020-01-01 ",
            "2020-01-01T00:00",
            "2020",
        )
    ],
]
MALFORMED_JSON_LINES = [
    " ",
    "null",
    "7",
    '[{"employee_id":"E1"}]',
    "{'employee_id':'E1'}",
    '{"employee_id":"E1"',
    '{"employee_id":"E1"} and more',
    '{"employee_id":"E1"},{"employee_id":"E2"}',
    '{"employee_id":"E1"}]',
    ' {"employee_id":7,"first_name":true,"last_name":{"b":[1],"a":null},"Salary":"x","salary":1e5} ',
    '{"employee_id":"E1","k":{"a":1,"a":2}, "list" : [ "],{", {"x":[1,2]} ] ,"z":"\\\\"}',
    '{"employee_id":"E\\u00e9\\n","\\u0073tatus":"","a.b":[],"":1}',
    *[
        f'{{"employee_id":"E1","salary":{salary}}}'
        for salary in ('"1"', '""', '"NaN"', "true", "[1]", "01")
    ],
    *[
        f'{{"employee_id":"E1","hire_date":{hire_date}}}'
        for hire_date in ('""', '"2023-02-29"', '"2020-1-1"', "20200101")
    ],
]
RULES = [
    ("id_given", "employee_id", "not_null", "fail", None, None, None, None),
    ("start_given", "hire_date", "not_null", "drop", None, None, None, None),
    ("pay_floor", "salary", "range", "drop", 400_000.0, None, None, None),
    ("pay_cap", "salary", "range", "warn", None, 2_000_000.0, None, None),
    ("any_pay", "salary", "range", "warn", None, None, None, None),
    ("short_name", "last_name", "length", "warn", 0.5, 5.0, None, None),
    ("one_letter", "last_name", "like", "warn", None, None, "Qu_ll", None),
    ("backslash", "job_title", "like", "warn", None, None, "%\\s%", None),
    ("empty_pattern", "email", "like", "warn", None, None, "", None),
    ("no_pattern", "email", "like", "warn", None, None, None, None),
    ("listed", "status", "one_of", "warn", None, None, None, ["Active", None, ""]),
    ("empty_list", "status", "one_of", "warn", None, None, None, []),
    ("no_list", "status", "one_of", "warn", None, None, None, None),
    ("wrong_case", "Status", "not_null", "fail", None, None, None, None),
    ("wrong_type", "hire_date", "range", "fail", 0.0, 1.0, None, None),
    ("text_of_pay", "salary", "length", "drop", 0.0, 1.0, None, None),
    ("unknown_kind", "email", "lookup", "drop", None, None, None, None),
]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to ``data_dir``, with all other input tables empty, and return its path."""
    return _write_data_folder(data_dir, dict.fromkeys(INPUT_SCHEMAS, []) | tables)


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    random = Random(seed)
    ids = [f"EMP{i:05d}" for i in range(1, 400)] + EDGE_CASE_IDS
    employees = [
        _random_record(random, employee_id)
        for employee_id in [*ids, *random.sample(ids, 100), *["EMP00000"] * 250]
    ]
    non_finite_rows = [
        employees[0]
        | {"department": f"Pay {salary}", "status": "Suspended", "salary": salary}
        for salary in (math.nan, math.inf, 1e300)
    ]
    bronze_rows = (
        employees + random.sample(employees, 30) + non_finite_rows * (seed % 2 == 0)
    )
    return _write_data_folder(
        data_dir,
        {
            "bronze_employees": [
                row | {"ingestion_timestamp": random.choice(DST_OVERLAP_TIMESTAMPS)}
                for row in bronze_rows
            ],
            "employee_exports": _generate_export_rows(
                random, employees + non_finite_rows
            ),
            "employee_feed": _generate_change_feed(random, employees + non_finite_rows),
            "csv_drops": _generate_file_drops(
                random,
                employees,
                _to_csv_line,
                MALFORMED_CSV_LINES[2:] + [" "],
                ",".join(EMPLOYEE_FIELDS),
            ),
            "json_drops": _generate_file_drops(
                random, employees, _to_json_line, MALFORMED_JSON_LINES, ""
            ),
            "erasure_requests": [
                {
                    "request_id": i,
                    "employee_id": employee_id,
                    "requested_at": utc_datetime(2024, 1, 1),
                }
                for i, employee_id in enumerate(
                    [None, "", "never issued", "EMP00000", *EDGE_CASE_IDS, *ids[5:60:5]]
                )
            ],
            "quality_rules": [dict(zip(RULE_SCHEMA.names, rule)) for rule in RULES],
        },
    )


def _write_data_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _random_value(random: Random, field: str) -> object:
    if random.random() < 0.25:
        return random.choice(EDGE_CASE_VALUES[field])
    return {
        "first_name": random.choice(["Ada", "Bo"]),
        "last_name": random.choice(["Quill", "Reed"]),
        "email": f"person{random.randrange(600)}@staff.example",
        "department": random.choice(["Billing", "Billing", "Sales", "Stores"]),
        "job_title": random.choice(["Clerk", "Clerk", "Fitter"]),
        "salary": round(random.uniform(200_000, 1_500_000), random.choice([-5, 2])),
        "hire_date": days_ago(random.randrange(3000)),
        "location": random.choice(["Northtown", "Southport"]),
        "status": random.choice(
            ["Active", "Active", "Active", "On Leave", "Terminated"]
        ),
    }[field]


def _random_record(random: Random, employee_id: str) -> dict:
    return {"employee_id": employee_id} | {
        field: _random_value(random, field) for field in RECORD_FIELDS
    }


def _mutate_record(random: Random, record: dict, probability: float) -> dict:
    return record | {
        field: _random_value(random, field)
        for field in RECORD_FIELDS
        if random.random() < probability
    }


def _generate_export_rows(random: Random, employees: list[dict]) -> list[dict]:
    rows = [
        _mutate_record(random, record, 0.03)
        | {"ingestion_timestamp": utc_datetime(2025, 11, 1), "export_date": export_date}
        for export_date in EXPORT_DATES
        for record in employees
        if random.random() < 0.9
    ]
    return [
        *rows,
        rows[0] | {"employee_id": "", "salary": 0.0, "export_date": EXPORT_DATES[1]},
    ]


def _generate_change_feed(random: Random, employees: list[dict]) -> list[dict]:
    microsecond = timedelta(microseconds=1)
    week = timedelta(hours=168)
    month_starts = [
        utc_datetime(year, month, 1)
        for year, month in [
            (2024, 5),
            (2025, 5),
            (2025, 10),
            (2026, 1),
            (2026, 4),
            (2026, 5),
        ]
    ]
    rows = []
    for change_id in random.sample(range(10_000), 4_000):
        changed_at = utc_datetime(2024, 3, 1) + timedelta(
            hours=random.randrange(24 * 800)
        )
        if random.random() < 0.2:
            changed_at = (
                random.choice(month_starts) - random.choice([0, 1]) * microsecond
            )
        delay = random.choice(
            [
                0 * microsecond,
                1_500_001 * microsecond,
                -week / 7,
                week,
                week + microsecond,
                9 * week,
            ]
        )
        # Clamp ingestion time to the feed's active period to keep the number of quarters small.
        ingested_at = min(
            max(changed_at + delay, utc_datetime(2025, 10, 1)),
            utc_datetime(2026, 6, 30),
        )
        change_type = random.choice(
            ["insert", "update", "update", "update", "update", "delete", "DELETE"]
        )
        record = _mutate_record(random, random.choice(employees), 0.15)
        if change_type == "delete" and random.random() < 0.8:
            record |= dict.fromkeys(RECORD_FIELDS)
        if ingested_at.year == 2026 and random.random() < 0.01:
            record["employee_id"] = random.choice([None, ""])
        record |= {
            "change_id": change_id,
            "change_type": change_type,
            "changed_at": changed_at,
            "ingestion_timestamp": ingested_at,
        }
        rows.append(record)
    return rows + random.sample(rows, 200)


def _to_csv_line(random: Random, record: dict) -> str:
    buffer = io.StringIO()
    quoting = random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(record.values())
    return buffer.getvalue()


def _to_json_line(random: Random, record: dict) -> str:
    pairs = [
        (key, value)
        for key, value in record.items()
        if value is not None or random.random() < 0.5
    ]
    return json.dumps(
        dict(random.sample(pairs, len(pairs))),
        default=str,
        ensure_ascii=random.random() < 0.5,
    )


def _generate_file_drops(
    random: Random,
    employees: list[dict],
    serialize,
    malformed_lines: list[str],
    header: str,
) -> list[dict]:
    contents = ["", header]
    for i in range(4):
        lines = (
            [serialize(random, record) for record in random.sample(employees, 40)]
            + malformed_lines
            + ["", header]
        )
        first_line = [header, "", lines[0]][i % 3]
        line_ending = random.choice(["\n", "\r\n"])
        contents.append(
            line_ending.join([first_line, *random.sample(lines, len(lines))])
            + random.choice(["", line_ending])
        )
    contents += [contents[1], contents[-1]]
    return [
        {
            "file_name": name,
            "landed_at": utc_datetime(2025, 1 + i, 1, 12, 0, 0, 123_456),
            "file_text": text,
        }
        for i, (name, text) in enumerate(
            zip(random.sample(FILE_NAMES, len(FILE_NAMES)), contents)
        )
    ]
