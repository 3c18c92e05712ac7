"""Test input builders and brute-force reference implementations. All text in these tests is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.session import create_small_dataframe
from tests.helpers import collect_records

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """id row size count rank score start end length offset label words tokens lines runs cell weight
    origin fingerprint sequence position section shard lane piece skipped _row _group _salt odd.name""".split()


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_documents_df_with_ids(spark, enumerate(texts))


def create_documents_df_with_ids(
    spark: SparkSession, rows: Iterable[Sequence]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = [
        F.create_map(F.lit(name), F.lit(1)).alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.select("*", *extra_cols)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    records = collect_records(df)
    assert len({row[id_col] for row in records}) == len(records)
    return {row[id_col]: row for row in records}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    syllables = "ba de ko mu ra te vo wy".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def groups_of(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and the minimum ID in its connected component."""
    roots = {node: node for node in ids}
    while unmerged_edges := [
        edge for edge in edges if roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    degrees = Counter(node for edge in edges for node in edge)
    return {node: (degrees[node], root) for node, root in roots.items()}
