"""DataFrame helpers shared by the operators. All of them run in the JVM, without Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterlake.operators.skew import join_lookup
from musterlake.schemas import quoted
from musterlake.session import materialize

# Broadcast a narrow table (a few numeric columns) up to this many rows, to avoid shuffling the text side of the join.
NARROW_BROADCAST_ROWS = 2_000_000

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for sending text to Python, unless the session already has one configured.

    Several copies of each batch are held outside the executor's heap, and the default size can be tens of megabytes.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols``, to avoid collisions with an operator's internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        *extra_cols,
    )


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the one that sorts first when cast to a string.

    The id column is checked for duplicates first, to avoid shuffling full rows when ids are already unique.
    """
    rows = rows.where(F.col(id_column).isNotNull())
    if (
        not rows.groupBy(id_column)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .count()
    ):
        return rows
    row_struct = F.struct(*map(quoted, rows.columns))
    return (
        rows.groupBy(id_column)
        .agg(F.min_by(row_struct, row_struct.cast("string")).alias("_row"))
        .select("_row.*")
    )


def fingerprint(*cols: Column | str) -> Column:
    """Return a 128-bit hash of ``cols`` as a struct of two longs."""
    return F.struct(
        F.xxhash64(F.lit(1), *cols).alias("high"),
        F.xxhash64(F.lit(2), *cols).alias("low"),
    )


def join_with_auto_broadcast(
    wide_df: DataFrame, narrow_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a materialized table of fixed-width rows on a unique key, broadcasting it if its row count allows."""
    return wide_df.join(
        (
            F.broadcast(narrow_df)
            if narrow_df.count() <= NARROW_BROADCAST_ROWS
            else narrow_df
        ),
        key,
        how,
    )


def with_running_sum(
    rows: DataFrame,
    name: str,
    amount: Column,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add column ``name`` with the running sum of ``amount``, partitioned by the non-null ``keys``.

    ``rows`` is scanned twice and must have a bucket column, ``lane``, that is non-decreasing along ``order``. Each
    bucket is summed separately and offset by the total of the preceding buckets, so large groups are split across tasks.
    """
    bucket_keys = [*keys, "lane"]
    bucket_total = F.col("_total")
    bucket_offset = (
        F.sum(bucket_total).over(Window.partitionBy(*keys).orderBy("lane"))
        - bucket_total
    )
    offsets_df = (
        rows.groupBy(bucket_keys)
        .agg(F.sum(amount).alias("_total"))
        .select(*bucket_keys, bucket_offset.alias("_ahead"))
    )
    running_window = (
        Window.partitionBy(bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = rows.join(offsets_df.hint("shuffle_hash"), bucket_keys)
    return joined_df.withColumn(
        name, F.col("_ahead") + F.sum(amount).over(running_window)
    ).drop("lane", "_ahead")


def with_tiles(rows: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Add a ``tile`` column so that each pair of query row and indexed row in a ``cell`` occurs in exactly one tile.

    ``rows`` must have ``cell``, ``id`` and ``is_visitor`` (true for query rows). If either side of a cell has a total
    ``weight`` above ``limit``, it is hashed into splits of about that weight and the other side is replicated per split.
    """

    def count_splits(side_filter: Column) -> Column:
        return F.greatest(F.ceil(F.sum(F.when(side_filter, weight)) / limit), F.lit(1))

    is_query = F.col("is_visitor")
    split_counts_df = rows.groupBy("cell").agg(
        count_splits(~is_query).alias("_across"), count_splits(is_query).alias("_down")
    )
    index_splits = F.col("_across")
    query_splits = F.col("_down")
    skewed_cells_df = materialize(
        split_counts_df.where(index_splits * query_splits > 1), "crowded_cells"
    )
    id_hash = F.xxhash64("id")
    tile_ids = F.when(
        is_query,
        F.sequence(
            F.pmod(id_hash, query_splits), index_splits * query_splits - 1, query_splits
        ),
    ).otherwise(
        F.sequence(
            F.pmod(id_hash, index_splits) * query_splits,
            (F.pmod(id_hash, index_splits) + 1) * query_splits - 1,
        )
    )
    joined_df = join_lookup(rows, skewed_cells_df, ["cell"], "left").fillna(
        1, ["_across", "_down"]
    )
    return joined_df.withColumn("tile", F.explode(tile_ids)).drop("_across", "_down")
