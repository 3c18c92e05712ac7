"""Tests for CSV and JSON file ingestion. The malformed lines are synthetic."""

from __future__ import annotations

import gzip
import json
import os
from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from musterlake.functions.records import parse_json_members
from musterlake.operators.expectations import RuleViolation
from musterlake.plans.refresh import files_to_reports
from musterlake.schemas import DROP_SCHEMA, EMPLOYEE_FIELDS
from musterlake.session import create_small_dataframe
from musterlake.sources.landing import filter_content_lines, parse_lines
from musterlake.sources.restoring import restore_files
from musterlake.statements import statement
from musterlake.streaming.drops import (
    stream_files_to_reports,
)
from musterlake.streaming.evolution import stream_schema_evolution
from tests.awkward import write_tables
from tests.helpers import query, collect_records, runs, utc_datetime

CSV_HEADER = ",".join(EMPLOYEE_FIELDS)
VALID_CSV_LINE = "E1,Ada,Quill,a@b.c,Billing,Clerk,500000,2020-01-01,Northtown,Active"
HIGH_PRECISION_NUMBER = "12345678901234567890.123456789"

# Each case is (file format, line, expected fields). None means the line should be rejected.
LINE_PARSING_CASES = [
    (
        "csv",
        VALID_CSV_LINE,
        {"salary": 500_000.0, "hire_date": date(2020, 1, 1), "status": "Active"},
    ),
    ("csv", ',"",,,,,,,,', dict.fromkeys(EMPLOYEE_FIELDS)),
    (
        "csv",
        ' E ,"a,""b""",#\\,,,,,,,',
        {"employee_id": " E ", "first_name": 'a,"b"', "last_name": "#\\"},
    ),
    ("csv", ',,,,,,"-1.50",,,', {"salary": -1.5}),
    ("csv", '"' + 'x""' * 50_000 + '",,,,,,,,,', {"employee_id": 'x"' * 50_000}),
    ("csv", ",,,,,,,2024-02-29,,", {"hire_date": date(2024, 2, 29)}),
    ("csv", ",,,,,,,2023-02-29,,", None),
    ("csv", ",,,,,,,0000-01-01,,", None),
    ("csv", ",,,,,,1e5,,,", None),
    ("csv", VALID_CSV_LINE + ",", None),
    ("csv", '"open,,,,,,,,,', None),
    ("csv", CSV_HEADER, None),
    ("json", "{}", dict.fromkeys(EMPLOYEE_FIELDS)),
    (
        "json",
        '{"status":"","salary":null,"Email":"x"}',
        {"status": "", "salary": None, "email": None},
    ),
    (
        "json",
        '{"salary":4.5e5,"status":[1,{"b":2,"a":3}]}',
        {"salary": 450_000.0, "status": '[1,{"b":2,"a":3}]'},
    ),
    ("json", '{"salary":"n/a","salary":7,"end of line":"1"}', {"salary": 7.0}),
    (
        "json",
        f'{{"status":{HIGH_PRECISION_NUMBER},"email":"\\u00e9"}}',
        {"status": HIGH_PRECISION_NUMBER, "email": "é", "location": None},
    ),
    (
        "json",
        '{"status":0,"status":[1e999, {"a, b": 0.10}],"email":null}',
        {"status": '[1e999,{"a, b":0.10}]'},
    ),
    ("json", '{"status":"a","k":{"a":1,"a":2}}', {"status": "a"}),
    ("json", '{"salary":"7"}', None),
    ("json", '{"salary":NaN}', None),
    ("json", '{"salary":{"a":1,"a":2}}', None),
    ("json", '{"hire_date":""}', None),
    ("json", '{"status":"a",}', None),
    ("json", "{} {}", None),
    ("json", '{},{"end of line":"0"}]', None),
]


@pytest.fixture(scope="module")
def parsed(spark) -> dict[int, dict]:
    rows = [
        (file_format, str(index), None, line)
        for index, (file_format, line, _) in enumerate(LINE_PARSING_CASES)
    ]
    schema = "file_format string, source_file string, ingestion_timestamp timestamp, line string"
    lines_df = create_small_dataframe(spark, rows, schema)
    return {
        int(row["source_file"]): row
        for row in collect_records(parse_lines(lines_df.repartition(2)))
    }


@pytest.mark.parametrize(
    "number",
    range(len(LINE_PARSING_CASES)),
    ids=[line[:40] for _, line, _ in LINE_PARSING_CASES],
)
def test_line_is_parsed_or_rejected(parsed, number):
    _, line, fields = LINE_PARSING_CASES[number]
    expected = (
        {"is_accepted": False, "line": line}
        if fields is None
        else {"is_accepted": True, **fields}
    )
    assert {name: parsed[number][name] for name in expected} == expected


def test_parse_json_members_round_trips_random_objects(spark):
    rng = Random(1)

    def random_string() -> str:
        return "".join(rng.choices('a é𝄞"\\,:{}[]\n\u2028', k=rng.randrange(5)))

    def random_value(depth: int) -> object:
        children = [
            random_value(depth - 1) for _ in range(rng.randrange(4) if depth else 0)
        ]
        return rng.choice(
            [
                random_string(),
                None,
                True,
                -1.5e-7,
                10**30,
                children,
                {random_string(): child for child in children},
            ]
        )

    objects = [
        {random_string(): random_value(3) for _ in range(index % 5)}
        for index in range(400)
    ]
    dump_options = [
        {"separators": (",", ":")},
        {"separators": (" ,\t", " : "), "ensure_ascii": False},
    ]
    lines = [(f" {json.dumps(obj, **rng.choice(dump_options))} ",) for obj in objects]
    actual_rows = collect_records(
        create_small_dataframe(spark, lines, "line string").select(
            parse_json_members(F.col("line")).alias("members")
        )
    )
    assert [
        {pair["key"]: json.loads(pair["value"]) for pair in row["members"]}
        for row in actual_rows
    ] == objects


def test_interrupted_restore_resumes_without_a_directory_per_upload(spark, tmp_path):
    archive_df = create_small_dataframe(
        spark,
        [(f"{n}.json", utc_datetime(2026, 1, 1), f"{n}\n") for n in range(40)],
        DROP_SCHEMA,
    )
    restore_files(archive_df, str(tmp_path))
    for part_file in list(tmp_path.glob("restored-*/part-*"))[:5]:
        part_file.unlink()
    restore_files(archive_df, str(tmp_path))
    contents = [
        text
        for path in tmp_path.glob("restored-*/part-*")
        if (text := path.read_text())
    ]
    assert (
        sorted(map(int, contents)) == list(range(40))
        and len(list(tmp_path.glob("restored-*"))) == 2
    )


def test_missing_employee_id_fails_batch_and_streaming_runs(spark, tmp_path):
    upload = {
        "file_name": "a.csv",
        "landed_at": utc_datetime(2026, 1, 1),
        "file_text": f"{CSV_HEADER}\n{VALID_CSV_LINE}\n,,,,,,,,,",
    }
    data_dir = write_tables(tmp_path, csv_drops=[upload])
    with pytest.raises(RuleViolation, match="valid_employee_id"):
        files_to_reports(spark, data_dir)
    with pytest.raises(StreamingQueryException, match="valid_employee_id"):
        stream_files_to_reports(spark, data_dir)


@pytest.mark.parametrize("lines_per_run", [1, 2, 3, 100])
def test_only_csv_headers_are_skipped_regardless_of_chunk_boundaries(
    spark, lines_per_run
):
    lines_by_file = {
        name: [f"{name}{index}" for index in range(line_count)]
        for name, line_count in zip("abcde", (3, 1, 2, 7, 4))
    }
    rows = [
        ("csv", name, None, name, 0, line)
        for name, lines in lines_by_file.items()
        for line in lines
    ]
    metadata_schema = "file_format string, source_file string, ingestion_timestamp timestamp, file_key string, split_start long"
    content_df = filter_content_lines(
        create_small_dataframe(spark, rows, f"{metadata_schema}, line string").coalesce(
            1
        ),
        lines_per_run,
    )
    assert sorted(row.line for row in content_df.collect()) == [
        line for lines in lines_by_file.values() for line in lines[1:]
    ]


@runs(stream_schema_evolution, on=["sample_dir", "empty_dir"])
def test_uploaded_objects_can_be_reconstructed_after_schema_evolution(result, data_dir):
    def to_canonical_json(record: dict) -> str:
        nested_fields = {
            key: json.loads(v)
            for key, v in record.items()
            if isinstance(v, str) and v.startswith(("{", "["))
        }
        numeric_fields = {
            key: float(value) for key, value in record.items() if type(value) is int
        }
        non_null_fields = {
            key: value
            for key, value in (record | nested_fields | numeric_fields).items()
            if value is not None
        }
        return json.dumps(non_null_fields, sort_keys=True, default=str)

    rows = result.drop_columns(["ingestion_timestamp", "source_file"]).to_pylist()
    reconstructed_lines = [
        to_canonical_json(row | json.loads(row.pop("rescued_values") or "{}"))
        for row in rows
    ]
    source_lines = (
        query(data_dir, statement("json_objects"))["object"].drop_null().to_pylist()
    )
    assert sorted(reconstructed_lines) == sorted(
        to_canonical_json(json.loads(line)) for line in source_lines
    )
