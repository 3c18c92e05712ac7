"""JSON ingestion with schema evolution: new keys become columns, and values with mismatched types are rescued."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    StringType,
    StructField,
    TimestampType,
)

from musterlake.functions.records import (
    parse_json_members,
    json_text,
    json_type,
    get_member_value,
)
from musterlake.functions.text import parse_strict_date
from musterlake.schemas import EMPLOYEE_TYPES, build_schema
from musterlake.session import materialize, short_lived_intermediates
from musterlake.sources.inputs import read_archives
from musterlake.sources.landing import (
    read_line_stream,
    bulk_listing,
    extract_uploaded_lines,
)
from musterlake.sources.replay import ArchiveReplay
from musterlake.sources.warehouse import Draft, Route, Table, Warehouse
from musterlake.streaming.drops import REJECTED_LINES, REJECTED_SCHEMA
from musterlake.streaming.runner import run_after_each_delivery, start_stream

EVOLVING_BRONZE = Table(
    "bronze_employees_widening",
    "Uploaded JSON records with every field that senders use",
    {"quality": "bronze"},
)

# A producer that uses data values as keys would grow the schema without bound. The stream fails beyond this limit.
MAX_FIELDS = 5_000

# Column metadata entry that stores the original JSON key.
JSON_KEY = "json_key"

_METADATA_TYPES = {
    "ingestion_timestamp": TimestampType(),
    "source_file": StringType(),
    "rescued_values": StringType(),
}
_RESERVED_COLUMNS = (
    *_METADATA_TYPES,
    *REJECTED_SCHEMA.names,
    "members",
    "to_table",
    "to_part",
    "stored_folder",
)
_COLUMN_TYPES = {"number": DoubleType(), "boolean": BooleanType()}


def watch_evolving_json(
    warehouse: Warehouse,
    folder: str,
    *,
    max_fields: int = MAX_FIELDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append every JSON object that lands in ``folder``, evolving the table schema when new keys appear.

    Each new key with a non-null value becomes a column of its most frequent type; objects and arrays are stored as
    JSON strings. Existing rows are not rewritten and read as null in new columns. Values that do not match their
    column type, such as a salary of ``"R450 000"``, are preserved verbatim in the ``rescued_values`` JSON object. The
    stream reads raw lines and takes its schema from the published table, so schema changes need no restart or reload.
    """
    initial_draft = warehouse.draft()
    initial_draft.declare(
        EVOLVING_BRONZE, build_schema(**EMPLOYEE_TYPES, **_METADATA_TYPES)
    )
    initial_draft.commit()
    folders = {"json": folder}

    def process_batch(draft: Draft, batch: DataFrame, batch_id: int) -> None:
        current_schema = draft.listing(EVOLVING_BRONZE).schema
        fields = [
            column for column in current_schema if column.name not in _METADATA_TYPES
        ]
        with short_lived_intermediates(warehouse.spark):
            lines = extract_uploaded_lines(batch, folders).withColumn(
                "members", parse_json_members(F.col("line"))
            )
            parsed = materialize(lines, "parsed_lines")
            new_fields = infer_new_fields(parsed, fields, max_fields)
            bronze_route = Route(
                EVOLVING_BRONZE,
                [*current_schema.names, *(field.name for field in new_fields)],
                F.isnotnull("members"),
            )
            draft.split(
                _add_typed_columns(parsed, fields + new_fields),
                [bronze_route, Route(REJECTED_LINES, REJECTED_SCHEMA.names)],
            )

    return start_stream(
        read_line_stream(warehouse.spark, folders),
        warehouse,
        "evolving_uploads",
        process_batch,
        every=every,
    )


def infer_new_fields(
    parsed: DataFrame, fields: Sequence[StructField], max_fields: int
) -> list[StructField]:
    """Infer a field for each new key in ``members`` that has a non-null value, most frequent key first."""
    max_new_fields = max(max_fields - len(fields), 0)
    new_keys = (
        parsed.select(F.inline("members"))
        .where(
            ~F.col("key").isin(*map(_get_json_key, fields)) & (F.col("value") != "null")
        )
        .groupBy("key", json_type(F.col("value")).alias("json_type"))
        .count()
        .groupBy("key")
        .agg(
            F.max_by("json_type", F.struct("count", "json_type")).alias("json_type"),
            F.sum("count").alias("uses"),
        )
        .orderBy(F.desc("uses"), "key")
        .take(max_new_fields + 1)
    )
    if len(new_keys) > max_new_fields:
        raise ValueError(
            f"the uploads use more than {max_fields} keys; mend the sender or raise max_fields"
        )
    used_names = {*_RESERVED_COLUMNS, *(field.name for field in fields)}
    new_fields = []
    for key, inferred_type, _ in new_keys:
        used_names.add(name := to_column_name(key, used_names))
        new_fields.append(
            StructField(
                name,
                _COLUMN_TYPES.get(inferred_type, StringType()),
                metadata={JSON_KEY: key},
            )
        )
    return new_fields


def to_column_name(key: str, used_names: Collection[str]) -> str:
    """Convert a JSON key to a unique column name.

    An unused snake_case key is returned unchanged. Other keys are normalized and given a hash suffix, so ``Grade``
    does not collide with ``grade``.
    """
    if key not in used_names and re.fullmatch("[a-z][a-z0-9_]{0,63}", key):
        return key
    words = re.findall("[A-Z]+(?![a-z])|[A-Za-z][a-z0-9]*", key) or ["field"]
    name = (
        f"{'_'.join(words).lower()[:48]}_{hashlib.sha256(key.encode()).hexdigest()[:6]}"
    )
    while name in used_names:
        name += "_"
    return name


def _get_json_key(field: StructField) -> str:
    return field.metadata.get(JSON_KEY, field.name)


def _add_typed_columns(parsed: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Add a typed column for each field, plus ``rescued_values`` for values that do not match the schema."""
    members = F.col("members")

    def is_schema_mismatch(member: Column) -> Column:
        matches_schema = member["value"] == "null"
        for data_type in dict.fromkeys(field.dataType for field in fields):
            keys = [
                _get_json_key(field) for field in fields if field.dataType == data_type
            ]
            matches_schema |= (
                member["key"].isin(keys)
                & _cast_or_null(member["value"], data_type).isNotNull()
            )
        return ~matches_schema

    def serialize_member(member: Column) -> Column:
        return F.concat(
            F.to_json(member["key"].cast("variant")), F.lit(":"), member["value"]
        )

    mismatches = F.array_join(
        F.transform(F.filter(members, is_schema_mismatch), serialize_member), ","
    )
    raw_values = {
        field.name: get_member_value(members, _get_json_key(field)) for field in fields
    }
    rescued = F.col("rescued_values")
    return parsed.withColumns(raw_values | {"rescued_values": mismatches}).select(
        *parsed.columns,
        *[
            _cast_or_null(F.col(field.name), field.dataType).alias(
                field.name, metadata=field.metadata
            )
            for field in fields
        ],
        F.when(rescued != "", F.concat(F.lit("{"), rescued, F.lit("}"))).alias(
            "rescued_values"
        ),
    )


def _cast_or_null(value: Column, data_type: DataType) -> Column:
    """Cast a raw JSON value to ``data_type``, returning null on a type mismatch. Any value can be cast to a string."""
    if isinstance(data_type, DateType):
        return parse_strict_date(json_text(value))
    if isinstance(data_type, BooleanType):
        return F.when(json_type(value) == "boolean", value == "true")
    if isinstance(data_type, DoubleType):
        # Reject lossy casts: a double loses precision on long IDs, and overflows or underflows on extreme values.
        number = value.try_cast(data_type)
        source_digits, cast_digits = (
            F.btrim(F.regexp_replace(text, "[eE].*|[-.]", ""), F.lit("0"))
            for text in (value, number)
        )
        fits_in_double = (F.length(source_digits) <= 15) & F.abs(number).between(
            1e-300, 1e300
        )
        return F.when(fits_in_double | (source_digits == cast_digits), number)
    return json_text(value)


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the JSON uploads incrementally across restarts, and return the table with its evolved schema."""
    replay = ArchiveReplay(read_archives(spark, data_dir, "json"))
    warehouse = Warehouse.scratch(spark, "widening")
    with bulk_listing(spark):
        run_after_each_delivery(
            replay.deliveries(),
            lambda: watch_evolving_json(warehouse, replay.folders["json"]),
        )
    return warehouse.read(EVOLVING_BRONZE)
