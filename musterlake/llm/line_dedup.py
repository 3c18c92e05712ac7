"""Deduplicate runs of lines across a corpus, keeping the first occurrence. Uses only DataFrame functions.

Lines are hashed to 128-bit ids. A repeated run cannot contain a unique line, so only the spans of repeated lines
between unique lines are indexed, and identical spans are indexed once. In their suffix array, all occurrences of a run
fall in one interval where the longest common prefix (LCP) is at least the run's length. The earliest one is kept.

A maximal repeat is covered by the minimal qualifying runs that start or end at each of its lines, so only their
intervals are enumerated, about two per line. Texts are shuffled once, to join them with the runs to remove.

Short runs, such as headers and footers, need no index: if a run is frequent, so is each of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterlake.functions.numbers import int_divide
from musterlake.functions.values import eval_once
from musterlake.llm.frames import (
    fingerprint,
    select_id_and_text,
    deduplicate_by_id,
    with_running_sum,
)
from musterlake.llm.suffix_array import build_suffix_array
from musterlake.schemas import quoted
from musterlake.session import materialize, materialize_result, shuffle_partitions

# A repeat is treated as coincidental only if it is below both thresholds.
MIN_RUN_CHARS = 50
MIN_COPIES = 5

_TRIM_CHARS = " \t\r"


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_RUN_CHARS, min_copies: int = MIN_COPIES
) -> DataFrame:
    """Remove from ``text`` every run of lines of at least ``min_chars`` characters that has an earlier occurrence.

    A non-blank line that occurs at least ``min_copies`` times is deduplicated regardless of length. With
    ``min_copies=2``, only blank lines can still repeat.

    Occurrences are ordered by ``doc_id``, then by starting line. Lines are compared after trimming spaces, tabs and
    carriage returns, and each line ending counts as one character. Blank lines and rare short lines are therefore
    removed only as part of a longer run, and the first occurrence of a line is always kept. Adds ``removed_lines`` and
    ``removed_runs``, whose ``start`` and exclusive ``end`` are zero-based line numbers in the original text.

    Null or empty texts are unchanged, long texts are not truncated, and a text with all its lines removed becomes
    empty. Rows with a null id are dropped, and the rest are deduplicated by id. Other columns are preserved, unless
    overwritten by the two added columns. Empty input returns no rows.
    """
    if min_chars < 2:
        raise ValueError(
            "a run must have at least 2 characters, counting its line ends"
        )
    if min_copies < 2:
        raise ValueError("a repeated line has at least 2 copies, counting the first")
    docs = deduplicate_by_id(docs, "doc_id")
    texts = select_id_and_text(docs)
    runs = materialize_result(
        docs.sparkSession,
        lambda: _find_runs_to_remove(texts, min_chars, min_copies),
        "later_runs",
    )

    rows = docs.select("doc_id", F.struct(*map(quoted, docs.columns)).alias("row"))
    removed_runs = F.coalesce("runs", F.array())
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(
        _remove_line_runs(F.col("row.text"), F.col("runs"))
    )
    num_removed = F.aggregate(
        removed_runs, F.lit(0), lambda total, run: total + run["end"] - run["start"]
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField("removed_lines", num_removed)
        .withField("removed_runs", removed_runs)
    )
    return (
        rows.join(runs.hint("shuffle_hash"), "doc_id", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _find_runs_to_remove(docs: DataFrame, min_chars: int, min_copies: int) -> DataFrame:
    lines = _compute_line_ids(docs)
    spans = _find_repeated_spans(lines, min_chars)
    duplicate_spans = spans.where(~F.col("is_first")).select(
        "sequence.*", F.size("symbols").alias("lines")
    )
    long_runs = duplicate_spans.unionByName(
        _find_duplicate_runs(spans.where("is_first"), min_chars)
    )
    return _merge_overlapping_runs(
        long_runs.unionByName(_find_duplicate_short_lines(lines, min_chars, min_copies))
    )


def _compute_line_ids(docs: DataFrame) -> DataFrame:
    """Return each line's ``doc_id``, line ``number``, fingerprint (``high`` and ``low``) and length in ``chars``."""
    line = F.btrim("line", F.lit(_TRIM_CHARS))
    exploded = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = exploded.select(
        "doc_id",
        "number",
        fingerprint(line).alias("symbol"),
        (F.length(line) + 1).alias("chars"),
    )
    return materialize(
        lines.select("doc_id", "number", "symbol.*", "chars"), "line_ids"
    )


def _find_duplicate_short_lines(
    lines: DataFrame, min_chars: int, min_copies: int
) -> DataFrame:
    """Return ``doc_id, start, lines`` for later occurrences of frequent, non-blank lines shorter than ``min_chars``."""
    # Salt the key so that a hot line, such as a footer on every page, is spread across tasks.
    salt = F.pmod(
        F.xxhash64("doc_id", "number"), F.lit(shuffle_partitions(lines.sparkSession))
    ).alias("lane")
    position = F.struct("doc_id", F.col("number").alias("start")).alias("place")
    short_lines = lines.where(F.col("chars").between(2, min_chars - 1)).select(
        "high", "low", salt, position
    )
    salted_keys = ["high", "low", "lane"]
    line_window = Window.partitionBy("high", "low")
    frequent_lines = (
        short_lines.groupBy(salted_keys)
        .agg(F.count("*").alias("copies"), F.min("place").alias("first"))
        .select(
            *salted_keys,
            F.sum("copies").over(line_window).alias("copies"),
            F.min("first").over(line_window).alias("first"),
        )
        .where(F.col("copies") >= min_copies)
    )
    duplicates = short_lines.join(
        frequent_lines.hint("shuffle_hash"), salted_keys
    ).where(F.col("place") > F.col("first"))
    return duplicates.select("place.*", F.lit(1).alias("lines"))


def _find_repeated_spans(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return the position (``sequence``), ``symbols`` and ``chars`` of repeated-line spans of at least ``min_chars``."""
    # Anti-join unique lines by position. Joining on the line id would send all copies of a line to one task.
    position_cols = ["doc_id", "number"]
    line_counts = lines.groupBy("high", "low").agg(
        *[F.min(name).alias(name) for name in position_cols], F.count("*").alias("n")
    )
    unique_lines = line_counts.where("n = 1").select(position_cols).hint("shuffle_hash")

    span_id = F.col("number") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("number")
    )
    span_lines = F.sort_array(
        F.collect_list(
            F.struct("number", F.struct("high", "low").alias("symbol"), "chars")
        )
    )
    spans = (
        lines.join(unique_lines, position_cols, "left_anti")
        .withColumn("skipped", span_id)
        .groupBy("doc_id", "skipped")
        .agg(
            F.min("number").alias("start"),
            F.sum("chars").alias("total"),
            span_lines.alias("members"),
        )
        .where(F.col("total") >= min_chars)
        .withColumn("sequence", F.struct("doc_id", "start"))
        .select("sequence", F.col("members.symbol").alias("symbols"), "members.chars")
    )
    spans = materialize(spans, "stretches")
    first_occurrences = spans.groupBy(fingerprint("symbols")).agg(
        F.min("sequence").alias("sequence")
    )
    flagged = spans.join(
        first_occurrences.select("sequence", F.lit(True).alias("is_first")),
        "sequence",
        "left",
    )
    return materialize(flagged.fillna(False, ["is_first"]), "marked_stretches")


def _find_duplicate_runs(spans: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc_id, start, lines`` for runs within distinct spans, excluding the earliest in each LCP interval."""
    exploded = spans.select(
        "sequence",
        F.posexplode(F.arrays_zip("symbols", "chars")).alias("offset", "line"),
    )
    lines = exploded.select(
        "sequence", "offset", F.col("line.symbols").alias("symbol"), "line.chars"
    )
    position = F.struct(
        "sequence.doc_id", (F.col("sequence.start") + F.col("offset")).alias("start")
    ).alias("place")
    runs = _find_minimal_runs(lines, min_chars).join(
        build_suffix_array(lines), ["sequence", "offset"]
    )
    runs = materialize(
        runs.select(position, "symbol", "lines", "rank", "lcp"), "shortest_runs"
    )

    # All occurrences of a run are present and adjacent in rank order. An LCP shorter than the run starts a new interval.
    is_interval_start = (F.col("lcp") < F.col("lines")).cast("long")
    ranks_per_bucket = (runs.agg(F.max("rank")).first()[0] or 0) // shuffle_partitions(
        runs.sparkSession
    ) + 1
    bucketed = runs.withColumn("lane", int_divide("rank", ranks_per_bucket))
    labeled = with_running_sum(
        bucketed, "interval", is_interval_start, ["symbol", "lines"], ["rank"]
    )
    labeled = materialize(labeled.drop("rank", "lcp"), "intervals")
    interval_keys = ["symbol", "lines", "interval"]
    first_occurrences = labeled.groupBy(*interval_keys).agg(
        F.min("place").alias("place")
    )
    return labeled.join(first_occurrences, ["place", "lines"], "left_anti").select(
        "place.*", "lines"
    )


def _find_minimal_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """Return the start and line count of runs that reach ``min_chars`` but would not without their first or last line."""
    span_window = Window.partitionBy("sequence").orderBy("offset")
    full_span_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_offsets = lines.withColumns(
        {
            "before": F.sum("chars").over(span_window) - F.col("chars"),
            "total": F.sum("chars").over(full_span_window),
            "left": F.max("offset").over(full_span_window) + 1 - F.col("offset"),
        }
    )
    lines_in_range = F.count("*").over(
        Window.partitionBy("sequence").orderBy("before").rangeBetween(0, min_chars - 1)
    )
    min_lines = F.when(
        F.col("total") - F.col("before") >= min_chars, lines_in_range.cast("int")
    )
    max_lines = F.greatest(
        "needed", F.coalesce(F.lead("needed").over(span_window), "left")
    )
    starts = (
        with_offsets.withColumn("needed", min_lines)
        .withColumn("longest", max_lines)
        .where(F.col("needed").isNotNull())
    )
    return starts.select(
        "sequence",
        "offset",
        "symbol",
        F.explode(F.sequence("needed", "longest")).alias("lines"),
    )


def _merge_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping runs and return a sorted ``runs`` array per ``doc_id``."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("end", F.col("start") + F.col("lines"))
        .withColumn(
            "opening",
            F.when(
                F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")
            ),
        )
        .withColumn("opening", F.max("opening").over(doc_window))
        .groupBy("doc_id", F.col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"))
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def drop_runs(lines: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), runs["end"])
        ends = F.concat(runs["start"], F.array(F.size(lines)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return F.array_join(eval_once(F.split(text, "\n"), drop_runs), "\n")
