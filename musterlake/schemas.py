"""Declared input schemas. Every field is nullable, so that dirty rows reach the quality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


EMPLOYEE_TYPES: dict[str, DataType] = {
    "employee_id": StringType(),
    "first_name": StringType(),
    "last_name": StringType(),
    "email": StringType(),
    "department": StringType(),
    "job_title": StringType(),
    "salary": DoubleType(),
    "hire_date": DateType(),
    "location": StringType(),
    "status": StringType(),
}
EMPLOYEE_FIELDS = tuple(EMPLOYEE_TYPES)
RECORD_FIELDS = EMPLOYEE_FIELDS[1:]

BRONZE_SCHEMA = build_schema(**EMPLOYEE_TYPES, ingestion_timestamp=TimestampType())
LANDED_SCHEMA = build_schema(
    **EMPLOYEE_TYPES,
    ingestion_timestamp=TimestampType(),
    source_file=StringType(),
    file_format=StringType(),
)
EXPORT_SCHEMA = build_schema(
    **EMPLOYEE_TYPES, ingestion_timestamp=TimestampType(), export_date=DateType()
)
FEED_SCHEMA = build_schema(
    change_id=LongType(),
    change_type=StringType(),
    changed_at=TimestampType(),
    **EMPLOYEE_TYPES,
    ingestion_timestamp=TimestampType(),
)
DROP_SCHEMA = build_schema(
    file_name=StringType(), landed_at=TimestampType(), file_text=StringType()
)
REQUEST_SCHEMA = build_schema(
    request_id=LongType(), employee_id=StringType(), requested_at=TimestampType()
)
RULE_SCHEMA = build_schema(
    rule_name=StringType(),
    field_name=StringType(),
    check_kind=StringType(),
    on_violation=StringType(),
    low_bound=DoubleType(),
    high_bound=DoubleType(),
    like_pattern=StringType(),
    allowed_values=ArrayType(StringType()),
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate ``df`` against ``schema``, widen numeric types and put the declared columns first.

    Extra columns are kept after them, and timestamps without a time zone are treated as UTC. Strings are never
    cast to numbers or dates here, because invalid input would silently become null.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _is_compatible_type(actual_types[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch("; ".join(errors))
    if list(actual_types.items())[: len(schema)] == [
        (field.name, field.dataType) for field in schema
    ]:
        return df
    declared_columns = [
        _cast_to_declared_type(field, actual_types[field.name]) for field in schema
    ]
    extra_columns = [quoted(name) for name in actual_types if name not in schema.names]
    return df.select(*declared_columns, *extra_columns)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _is_compatible_type(actual_type: DataType, declared_type: DataType) -> bool:
    if isinstance(declared_type, DoubleType):
        return isinstance(actual_type, NumericType)
    if isinstance(declared_type, LongType):
        return isinstance(actual_type, IntegralType)
    if isinstance(declared_type, TimestampType):
        return isinstance(actual_type, (TimestampType, TimestampNTZType))
    return actual_type.simpleString() == declared_type.simpleString()


def _cast_to_declared_type(field: StructField, actual_type: DataType) -> Column:
    value = F.col(field.name)
    if isinstance(actual_type, TimestampNTZType):
        value = F.concat(value.cast("string"), F.lit("Z"))
    return value.cast(field.dataType).alias(field.name)
