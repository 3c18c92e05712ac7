"""Fuzzy matching of ids whose texts are within edit distance 1, without comparing all pairs in a block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterlake.functions.numbers import explode_range
from musterlake.operators.skew import join_lookup
from musterlake.session import materialize, shuffle_partitions


def find_ids_within_one_edit(
    df: DataFrame,
    id_column: str,
    block_keys: Sequence[str],
    text: str,
    ids_per_tile: int = 512,
) -> DataFrame:
    """Return ``id_a < id_b, distance`` for id pairs with rows in the same block and texts at most one edit apart.

    None of the columns may be null. ``distance`` is the minimum over the ids' rows. Distinct texts are matched
    first, and only confirmed matches are expanded to ids. If many ids share a text, they are hashed into
    buckets (tiles) to spread pair generation across tasks.
    """
    entries = df.select(
        F.struct(F.struct(*block_keys).alias("block"), F.col(text).alias("text")).alias(
            "key"
        ),
        id_column,
    )
    entries = materialize(entries.toDF("key", "id").distinct(), "entries")
    tile_count = F.ceil(F.count("*") / ids_per_tile).alias("tiles")
    texts = entries.groupBy("key").agg(
        tile_count, (F.count("*") > 1).alias("is_shared")
    )
    # Materialize so the generated ids are stable across downstream reads and task retries.
    texts = materialize(
        texts.withColumn("number", F.monotonically_increasing_id()), "texts"
    )

    exact_matches = texts.where("is_shared").select("key", "tiles", "key", "tiles")
    matches = materialize(_find_one_edit_pairs(texts).union(exact_matches), "matches")
    matched_keys = (
        matches.select("key_a", "tiles_a")
        .union(matches.select("key_b", "tiles_b"))
        .toDF("key", "tiles")
    )
    tiled_ids = join_lookup(
        entries, materialize(matched_keys.distinct(), "matched"), ["key"]
    )
    tiled_ids = tiled_ids.select("key", F.pmod(F.xxhash64("id"), "tiles"), "id")

    pairs = matches
    for side in "ab":
        join_keys = [f"key_{side}", f"tile_{side}"]
        pairs = pairs.withColumn(
            f"tile_{side}", explode_range(0, F.col(f"tiles_{side}") - 1)
        )
        pairs = pairs.repartition(shuffle_partitions(df.sparkSession), *join_keys).join(
            tiled_ids.toDF(*join_keys, side), join_keys
        )

    distance = (F.col("key_a") != F.col("key_b")).cast("int")
    return (
        pairs.where(
            F.when(distance == 0, F.col("a") < F.col("b")).otherwise(
                F.col("a") != F.col("b")
            )
        )
        .groupBy(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"))
        .agg(F.min(distance).alias("distance"))
    )


def _find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Find pairs of texts in the same block at edit distance 1, using a symmetric delete index.

    Each text is indexed by itself and by every single-character deletion. Texts one edit apart share a variant,
    and few others can, so an equi-join finds all of them in a block of any size. Only the variant's hash and
    the text's generated id are shuffled; candidates are then verified.
    """
    text, delete_pos = F.col("key.text"), F.col("cut")
    variant = F.when(delete_pos == 0, text).otherwise(
        F.overlay(text, F.lit(""), delete_pos, F.lit(1))
    )
    is_duplicate = (delete_pos > 1) & (
        F.substring(text, delete_pos, 1) == F.substring(text, delete_pos - 1, 1)
    )
    variants = (
        texts.withColumn("cut", explode_range(0, F.length(text)))
        .where(~is_duplicate)
        .select(F.xxhash64("key.block", variant), "number")
    )
    # The hint stops Spark from broadcasting the variants, whose row count it underestimates.
    variant_matches = variants.toDF("form", "a").join(
        variants.toDF("form", "b").hint("merge"), "form"
    )
    candidates = variant_matches.where(F.col("a") < F.col("b")).select("a", "b")
    for side in "ab":
        text_lookup = texts.select("number", "key", "tiles").toDF(
            side, f"key_{side}", f"tiles_{side}"
        )
        candidates = candidates.join(text_lookup, side)
    is_match = (F.col("key_a.block") == F.col("key_b.block")) & (
        F.levenshtein("key_a.text", "key_b.text", 1) == 1
    )
    return candidates.where(is_match).select("key_a", "tiles_a", "key_b", "tiles_b")
