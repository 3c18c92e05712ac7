"""Build a generalised suffix array and longest common prefix (LCP) array using only DataFrame functions.

Suffixes are sorted by prefix doubling (Manber and Myers, 1990). A suffix's rank is the start position of its tie group,
so each iteration only reorders within groups (Larsson and Sadakane, 1999) and skips sequences with no remaining ties.
Each sequence ends in a unique sentinel, so common prefixes never cross sequence boundaries.

Only irreducible LCP values (those that cannot be extended to the left) are computed directly, which takes O(n log n)
comparisons in total. Every other value is one less than the value at the previous offset
(Kärkkäinen, Manzini and Puglisi, 2009).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from musterlake.operators.ordered import order_groups
from musterlake.operators.skew import join_lookup, compute_slice_size
from musterlake.session import materialize


def build_suffix_array(symbols_df: DataFrame) -> DataFrame:
    """Return ``sequence, offset, rank, lcp`` from rows of ``sequence, offset, symbol`` with zero-based offsets.

    ``rank`` is the suffix's zero-based position in sorted order, and ``lcp`` is the number of leading symbols it shares
    with the suffix at the previous rank. Ties between equal suffixes are broken by ``sequence``.
    """
    return _with_lcp(_sort_suffixes(symbols_df))


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("offset")


def _sort_suffixes(symbols_df: DataFrame) -> DataFrame:
    """Compute each suffix's ``rank``, the integer code of its first symbol (``letter``) and its length (``left``).

    ``parted`` is the depth at which the suffix was split from its predecessor in sorted order. Their LCP is at least
    that depth and less than twice that depth.
    """
    num_symbols = symbols_df.count()
    skew_threshold = compute_slice_size(symbols_df, num_symbols)
    zero = F.lit(0).cast("long")
    tied_df = symbols_df.select(
        "sequence", "offset", F.col("symbol").alias("key")
    ).withColumns(
        {
            "rank": zero,
            "letter": zero,
            "parted": F.lit(0),
            "peers": F.lit(num_symbols).cast("long"),
        }
    )
    resolved_dfs = []
    max_group_size = num_symbols
    depth = 0
    while not resolved_dfs or max_group_size > 1:
        ranked_df = _refine_ranks(
            tied_df, depth, skew_threshold, has_crowds=max_group_size > skew_threshold
        )
        ranked_df = (
            ranked_df if depth else ranked_df.withColumn("letter", F.col("rank"))
        )
        depth = max(1, 2 * depth)

        lead_rank = F.lead("rank", depth).over(_sequence_window())
        full_window = _sequence_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        state_columns = {
            "key": F.struct(
                lead_rank.alias("ahead"),
                F.when(lead_rank.isNull(), F.col("sequence")).alias("end_mark"),
            ),
            "left": F.max("offset").over(full_window) + 1 - F.col("offset"),
            "has_ties": F.max("peers").over(full_window) > 1,
        }
        state_df = materialize(ranked_df.withColumns(state_columns), "suffix_ranks")
        resolved_dfs.append(
            state_df.where(~F.col("has_ties")).select(
                "sequence", "offset", "rank", "letter", "parted", "left"
            )
        )
        tied_df = state_df.where("has_ties")
        max_group_size = state_df.agg(F.max("peers")).first()[0] or 0
    return reduce(DataFrame.unionByName, resolved_dfs)


def _refine_ranks(
    suffixes_df: DataFrame, depth: int, skew_threshold: int, has_crowds: bool
) -> DataFrame:
    """Split each tie group by ``key``. Groups larger than ``skew_threshold`` are pre-aggregated and ranked in slices."""
    group_window = Window.partitionBy("rank").orderBy("key")
    counted_df = suffixes_df.where(F.col("peers") <= skew_threshold).withColumns(
        {
            "smaller": F.rank().over(group_window).cast("long") - 1,
            "equal": F.count("*").over(
                group_window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
        }
    )
    if has_crowds:
        skewed_df = suffixes_df.where(F.col("peers") > skew_threshold)
        key_counts_df = materialize(
            skewed_df.groupBy("rank", "key").agg(F.count("*").alias("equal")),
            "suffix_keys",
        )
        cumulative_df = (
            order_groups(key_counts_df, ["rank"], ["key"])
            .with_sums({"through": F.col("equal")})
            .rows
        )
        lookup_df = cumulative_df.select(
            "rank", "key", "equal", (F.col("through") - F.col("equal")).alias("smaller")
        )
        counted_df = counted_df.unionByName(
            join_lookup(
                skewed_df, materialize(lookup_df, "suffix_key_ranks"), ["rank", "key"]
            )
        )
    updated_columns = {
        "rank": F.col("rank") + F.col("smaller"),
        "parted": F.when(F.col("smaller") > 0, depth).otherwise(F.col("parted")),
        "peers": F.col("equal"),
    }
    return counted_df.withColumns(updated_columns).drop("smaller", "equal")


def _with_lcp(suffixes_df: DataFrame) -> DataFrame:
    suffixes_df = materialize(
        suffixes_df.withColumn("preceding", F.lag("letter").over(_sequence_window())),
        "suffixes",
    )
    predecessor = F.struct("sequence", "offset", "left", "preceding").alias("other")
    pairs_df = suffixes_df.join(
        suffixes_df.select((F.col("rank") + 1).alias("rank"), predecessor),
        "rank",
        "left",
    )
    is_irreducible = ~F.coalesce(
        F.col("preceding") == F.col("other.preceding"), F.lit(False)
    )
    max_lcp = F.least(
        F.greatest(2 * F.col("parted") - 1, F.lit(0)),
        F.col("left"),
        F.col("other.left"),
    )
    pairs_df = pairs_df.select(
        "sequence",
        "offset",
        "rank",
        "parted",
        "other",
        F.when(is_irreducible, max_lcp).alias("at_most"),
    )
    pairs_df = materialize(pairs_df, "neighbouring_suffixes")

    pair_positions = F.array(
        F.struct("sequence", "offset"), F.struct("other.sequence", "other.offset")
    )
    mismatches_df = (
        pairs_df.where(F.col("at_most") > F.col("parted"))
        .select(
            "rank",
            pair_positions.alias("ends"),
            F.explode(F.sequence("parted", F.col("at_most") - 1)).alias("step"),
        )
        .select("rank", "step", F.inline("ends"))
        .withColumn("offset", F.col("offset") + F.col("step"))
        .join(
            suffixes_df.select("sequence", "offset", "letter"), ["sequence", "offset"]
        )
        .repartition("rank")
        .groupBy("rank", "step")
        .agg((F.min("letter") != F.max("letter")).alias("differs"))
        .where("differs")
        .groupBy("rank")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.col("offset") + F.coalesce("mismatch", "at_most")
    lcp = F.last(match_end, ignorenulls=True).over(_sequence_window()) - F.col("offset")
    return pairs_df.join(mismatches_df, "rank", "left").select(
        "sequence", "offset", "rank", lcp.alias("lcp")
    )
