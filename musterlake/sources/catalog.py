"""Catalog registration of published tables, with their descriptions and tags, for dashboards and ad-hoc queries.

A table's folders are the partitions of an external backing table, ``<name>_folders_<schema hash>``. Readers query the
view ``<name>``, which selects the current partitions, so one ``ALTER VIEW`` atomically switches both data and schema.
The previous version's partitions stay registered until the next switch, so already planned queries can still run.
All statements are metadata-only and never modify data files.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from musterlake.schemas import quoted
from musterlake.session import run_concurrently

RESERVED_PROPERTIES = frozenset(
    {"collation", "comment", "external", "location", "owner", "path", "provider"}
)

_FOLDER_COLUMN = "stored_folder"


@dataclass(frozen=True)
class Definition:
    schema: StructType
    folders: Sequence[str]
    description: str
    tags: Mapping[str, str]
    shown_as: str | None


class Database:
    """A catalog database, such as ``hr`` or ``catalog.hr``, which is created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self._spark = spark
        self._name = ".".join(map(quoted, name.split(".")))
        self._location = location
        self._defined: dict[str, Definition] = {}
        self._attached: dict[str, dict[str, set[str]]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION {_sql_literal(location)}"
        )

    def define(self, definitions: Mapping[str, Definition]) -> None:
        """Create or update the view and backing table for each definition."""
        changed = [
            (name, desired)
            for name, desired in definitions.items()
            if desired != self._defined.get(name)
        ]
        run_concurrently(
            self._spark,
            [partial(self._define, name, desired) for name, desired in changed],
        )

    def _define(self, name: str, desired: Definition) -> None:
        # Evict the cached definition until all statements succeed, so a retry after an error re-reads the catalog.
        previous = self._defined.pop(name, None)
        registered = self._attached[name] if previous else self._stored_backing(name)
        self._attach(name, desired, registered)
        self._switch_view(name, desired, previous)
        if previous:
            self._detach(name, registered, kept=(previous, desired))
        self._defined[name], self._attached[name] = desired, registered

    def _attach(
        self, name: str, desired: Definition, registered: dict[str, set[str]]
    ) -> None:
        table = _backing_table_name(name, desired.schema)
        if table not in registered:
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({_columns_ddl(desired.schema)}) USING parquet "
                f"PARTITIONED BY ({_FOLDER_COLUMN} string) LOCATION {_sql_literal(f'{self._location}/{table}')}"
            )
            registered[table] = set()
        folders = {_hash_key(folder): folder for folder in desired.folders}
        if new_keys := sorted(folders.keys() - registered[table]):
            partitions = " ".join(
                f"{_partition_clause(key)} LOCATION {_sql_literal(folders[key])}"
                for key in new_keys
            )
            self._spark.sql(
                f"ALTER TABLE {self._qualified(table)} ADD IF NOT EXISTS {partitions}"
            )
            registered[table].update(new_keys)

    def _switch_view(
        self, name: str, desired: Definition, previous: Definition | None
    ) -> None:
        sql = self._spark.sql
        view = self._qualified(name)
        table = self._qualified(_backing_table_name(name, desired.schema))
        keys = ", ".join(_sql_literal(_hash_key(folder)) for folder in desired.folders)
        partition_filter = f"{_FOLDER_COLUMN} IN ({keys})" if keys else "false"
        base_query = f"SELECT {', '.join(map(quoted, desired.schema.names))} FROM {table} WHERE {partition_filter}"
        view_query = (
            desired.shown_as.format(rows=f"({base_query})")
            if desired.shown_as
            else base_query
        )
        tag_pairs = ", ".join(
            f"{_sql_literal(key)} = {_sql_literal(value)}"
            for key, value in desired.tags.items()
        )
        properties = f"TBLPROPERTIES ({tag_pairs})" if tag_pairs else ""
        if desired.description != (
            previous.description if previous else self._stored_description(view)
        ):
            sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT {_sql_literal(desired.description)} {properties} AS {view_query}"
            )
        else:
            sql(f"ALTER VIEW {view} AS {view_query}")
            if properties and (previous is None or previous.tags != desired.tags):
                sql(f"ALTER VIEW {view} SET {properties}")

    def _detach(
        self, name: str, registered: dict[str, set[str]], kept: Sequence[Definition]
    ) -> None:
        for table in list(registered):
            versions = [
                definition
                for definition in kept
                if _backing_table_name(name, definition.schema) == table
            ]
            stale_keys = registered[table] - {
                _hash_key(folder) for version in versions for folder in version.folders
            }
            if not versions:
                self._spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")
                del registered[table]
            elif stale_keys:
                partitions = ", ".join(map(_partition_clause, sorted(stale_keys)))
                self._spark.sql(
                    f"ALTER TABLE {self._qualified(table)} DROP IF EXISTS {partitions}"
                )
                registered[table] -= stale_keys

    def _stored_backing(self, name: str) -> dict[str, set[str]]:
        """Read a view's backing tables and their partition keys from the catalog."""
        sql, registered = self._spark.sql, {}
        for row in sql(
            f"SHOW TABLES IN {self._name} LIKE '{name}_folders_*'"
        ).collect():
            if re.fullmatch(f"{name}_folders_[0-9a-f]{{8}}", row.tableName):
                table = self._qualified(row.tableName)
                # Dropping a managed table, or its partitions, would delete data this library does not own.
                if self._spark.catalog.getTable(table).tableType != "EXTERNAL":
                    raise ValueError(f"{table} exists and is not an external table")
                partitions = sql(f"SHOW PARTITIONS {table}").collect()
                registered[row.tableName] = {
                    partition[0].split("=")[1] for partition in partitions
                }
        return registered

    def _stored_description(self, view: str) -> str | None:
        catalog = self._spark.catalog
        return catalog.getTable(view).description if catalog.tableExists(view) else None

    def _qualified(self, name: str) -> str:
        return f"{self._name}.{quoted(name)}"


def _columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def _backing_table_name(name: str, schema: StructType) -> str:
    return f"{name}_folders_{_hash_key(_columns_ddl(schema))[:8]}"


def _hash_key(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def _partition_clause(key: str) -> str:
    return f"PARTITION ({_FOLDER_COLUMN} = {_sql_literal(key)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
