"""Mix sources according to target weights, using only DataFrame functions.

Each source's documents are randomly ordered, concatenated and split into blocks with a fixed word count. A source is
sampled for every slot of every output shard. The per-shard counts are multinomial conditioned on the totals: sampling
is without replacement from one draw id ("ticket") per required block, so shards vary randomly but the overall mix is
fixed. A keyed permutation, different for each epoch, maps a source's n-th draw to a block index used as the join key.

Only ids and sizes are shuffled until ``apply_mix_plan`` joins in the texts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterlake.functions.numbers import int_divide
from musterlake.functions.values import eval_once
from musterlake.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    with_running_sum,
)
from musterlake.operators.ordered import order_groups
from musterlake.operators.skew import join_lookup
from musterlake.schemas import quoted
from musterlake.session import materialize, shuffle_partitions

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

BLOCK_WORDS = 2048
SHARD_BLOCKS = 1024
SHUFFLE_ROUNDS = 48

# Draw ids are grouped into chunks of this size so that they can be matched to their source with an equi-join.
_DRAWS_PER_CHUNK = 4096


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. Source names are wrapped in an ``origin`` struct to make the join key null-safe.

    ``sizes`` has ``doc_id, origin, size`` and ``targets`` has ``origin, source_size, target``. ``spans`` has one row
    per document span in a sampled block: ``shard, slot, offset, origin, epoch, doc_id, start, length``, in words.
    """

    sizes: DataFrame
    targets: DataFrame
    spans: DataFrame

    def per_document(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, source``. ``taken`` counts sampled words, including repeats."""
        sampled_words = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        joined = (
            join_lookup(self.sizes, self.targets, ["origin"])
            .join(sampled_words, "doc_id", "left")
            .fillna(0, ["taken"])
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source, weight``, assigning ``weight_cycle`` round-robin to sources in code point order, nulls last."""
    names = docs.select("source", F.col("source").isNull().alias("is_null")).distinct()
    sources = materialize(
        names.withColumn("name", F.coalesce(F.col("source").cast("string"), F.lit(""))),
        "sources",
    )
    numbered = _with_global_sums(sources, ["is_null", "name"], {"number": F.lit(1)})
    weights = F.array(*[F.lit(float(weight)) for weight in weight_cycle])
    return numbered.select(
        "source",
        F.get(weights, ((F.col("number") - 1) % len(weight_cycle)).cast("int")).alias(
            "weight"
        ),
    )


def plan_source_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the word count of ``docs``, allocated by ``weights`` (``source, weight``).

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other sources. Each
    source meets its target to the nearest word, and the mix is deterministic for a given input and seed.

    Null or blank texts have size 0 and are never sampled; long texts span several blocks. Null is a valid source, and
    sources without a positive weight are not sampled. Rows with a null id are dropped, and the rest are deduplicated
    by id. Other columns are ignored, and empty input produces an empty mix.
    """
    if min(volume, max_epochs) < 0 or min(block_words, shard_blocks) < 1:
        raise ValueError(
            "volume and epochs must not be negative, and blocks and shards not empty"
        )
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(f"{NON_WHITESPACE_PATTERN}+")), F.lit(0)
    ).cast("long")
    unique_docs = select_id_and_text(
        deduplicate_by_id(docs, "doc_id"), F.struct("source").alias("origin")
    )
    sizes = materialize(
        unique_docs.select("doc_id", "origin", word_count.alias("size")),
        "document_sizes",
    )
    targets = _compute_source_targets(sizes, weights, volume, max_epochs)

    draws = _sample_blocks(
        _compute_source_quotas(targets, block_words), block_words, shard_blocks, seed
    )
    spans = (
        _build_blocks(sizes, block_words, seed)
        .join(draws, ["origin", "block"])
        .where(F.col("offset") < F.col("words"))
    )
    length = F.least("length", F.col("words") - F.col("offset")).alias("length")
    return MixPlan(
        sizes,
        targets,
        spans.select(
            "shard", "slot", "offset", "origin", "epoch", "doc_id", "start", length
        ),
    )


def apply_mix_plan(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return each row of ``docs`` as often as ``plan`` samples it. Partially sampled texts yield one row per span."""
    epoch_window = Window.partitionBy("doc_id", "epoch").orderBy("start")
    spans = plan.spans.select("doc_id", "epoch", "start", "length").repartition(
        "doc_id"
    )
    skipped_words = (
        F.col("start") + F.col("length") - F.sum("length").over(epoch_window)
    )
    merged_spans = (
        spans.withColumn("skipped", skipped_words)
        .groupBy("doc_id", "epoch", "skipped")
        .agg(
            F.min("start").cast("int").alias("start"),
            F.sum("length").cast("int").alias("length"),
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("epoch", "start", "length"))).alias(
                "stretches"
            )
        )
        .join(plan.sizes.select("doc_id", "size"), "doc_id")
    )
    rows = deduplicate_by_id(docs, "doc_id").select(
        "doc_id", F.struct(*map(quoted, docs.columns)).alias("row")
    )
    texts = F.explode(
        _extract_spans(F.col("row.text"), F.col("size"), F.col("stretches"))
    ).alias("text")
    # Separate the other columns before exploding, or each span would carry a copy of the full text.
    joined = rows.join(merged_spans, "doc_id").withColumn(
        "others", F.col("row").withField("text", F.lit(""))
    )
    row = F.col("others").withField("text", F.col("text"))
    return joined.select("others", texts).select(row.alias("row")).select("row.*")


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Apply a keyed permutation of ``[0, count)`` using the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_num), count) - position, count)
        return F.when(
            F.xxhash64(key, round_num, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _extract_spans(text: Column, word_count: Column, spans: Column) -> Column:
    """Return the text of each span. The text is split into words once, and only if some span is partial."""

    def extract_all(words: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_text = F.array_join(
                F.slice(words, span["start"] + 1, span["length"]), ""
            )
            return F.when(span["length"] == word_count, text).otherwise(span_text)

        return F.transform(spans, extract_span)

    needs_split = F.array_min(spans["length"]) < word_count
    return eval_once(
        F.when(
            needs_split,
            F.regexp_extract_all(
                text, F.lit(f"{NON_WHITESPACE_PATTERN}+{WHITESPACE_PATTERN}*"), 0
            ),
        ),
        extract_all,
    )


def _with_global_sums(
    df: DataFrame,
    order_by: Sequence[str],
    running_sums: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and totals over the entire DataFrame, splitting large inputs into slices."""
    return (
        order_groups(df.withColumn("_all", F.lit(0)), ["_all"], order_by)
        .with_sums(running_sums, totals)
        .rows.drop("_all")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target by water-filling: its weight times a common scale factor, up to its epoch cap.

    Sources are sorted by when they reach their cap. Each yields a candidate scale, assuming only the preceding
    sources are capped. No candidate exceeds the true scale and one equals it, so the maximum is used.
    """
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "origin", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "source_sizes"
    )

    size = F.col("source_size")
    weight = F.col("weight")
    budget = volume * (sources.agg(F.sum(size)).first()[0] or 0)
    weighted = sources.where(weight > 0).withColumns(
        {"lasts": size / weight, "tie": F.xxhash64("origin")}
    )
    cumulative = _with_global_sums(
        weighted,
        ["lasts", "tie"],
        {"sizes": size, "weights": weight},
        {"all_weights": weight},
    )
    candidate_scale = (budget - max_epochs * (F.col("sizes") - size)) / (
        F.col("all_weights") - F.col("weights") + weight
    )
    scale = cumulative.agg(F.max(candidate_scale)).first()[0] or 0.0
    return sources.select(
        "origin",
        size,
        F.least(size * float(max_epochs), weight * scale).alias("target"),
    )


def _compute_source_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Return each contributing source's word quota (``wanted``), block ``draws`` and first draw id (``first_ticket``)."""

    def count_blocks(word_count: Column) -> Column:
        return int_divide(word_count + block_words - 1, block_words)

    size = F.col("source_size")
    target_words = F.round("target").cast("long")
    num_draws = int_divide(target_words, size) * count_blocks(size) + count_blocks(
        target_words % size
    )
    quotas = targets.where(target_words > 0).select(
        "origin",
        size,
        target_words.alias("wanted"),
        count_blocks(size).alias("blocks"),
        num_draws.alias("draws"),
    )
    cumulative = _with_global_sums(quotas, ["origin"], {"tickets": F.col("draws")})
    return materialize(
        cumulative.withColumn("first_ticket", F.col("tickets") - F.col("draws")),
        "source_quotas",
    )


def _count_slots_per_shard(
    quotas: DataFrame, shard_blocks: int, seed: int
) -> DataFrame:
    """Randomly assign slots to sources and return the ``slots`` and their ``count`` per shard and source."""
    total_draws = quotas.agg(F.max("tickets")).first()[0] or 0
    draw_id = permute_index(F.col("id"), F.lit(max(total_draws, 1)), F.lit(seed))
    slots = quotas.sparkSession.range(total_draws).select("id", draw_id.alias("ticket"))
    chunk_ids = F.sequence(
        int_divide("first_ticket", _DRAWS_PER_CHUNK),
        int_divide(F.col("tickets") - 1, _DRAWS_PER_CHUNK),
    )
    source_ranges = quotas.select(
        "origin", "first_ticket", "tickets", F.explode(chunk_ids).alias("roll")
    )
    counts = (
        slots.withColumn("roll", int_divide("ticket", _DRAWS_PER_CHUNK))
        .join(source_ranges, "roll")
        .where(F.col("ticket").between(F.col("first_ticket"), F.col("tickets") - 1))
        .groupBy(int_divide("id", shard_blocks).alias("shard"), "origin")
        .agg(
            F.count("*").alias("count"),
            F.sort_array(F.collect_list(F.col("id") % shard_blocks)).alias("slots"),
        )
    )
    return materialize(counts, "shard_counts")


def _sample_blocks(
    quotas: DataFrame, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Return the ``block`` sampled for each slot and the maximum number of ``words`` to take from it."""
    counts = _count_slots_per_shard(quotas, shard_blocks, seed)
    cumulative = (
        order_groups(counts, ["origin"], ["shard"])
        .with_sums({"so_far": F.col("count")})
        .rows
    )
    with_quotas = join_lookup(cumulative, quotas, ["origin"], keys_as_in=counts)
    slots = with_quotas.select("*", F.posexplode("slots").alias("nth", "slot"))

    source_draw_idx = F.col("so_far") - F.col("count") + F.col("nth")
    epoch = int_divide(source_draw_idx, F.col("blocks"))
    epoch_offset = source_draw_idx % F.col("blocks")
    num_full_blocks = int_divide("source_size", block_words)
    # A source's partial block comes last in each epoch, so that all preceding draws have a known size.
    permuted_idx = permute_index(
        epoch_offset, num_full_blocks, F.xxhash64(F.lit(seed), "origin", epoch)
    )
    block = F.when(epoch_offset < num_full_blocks, permuted_idx).otherwise(epoch_offset)
    remaining_words = (
        F.col("wanted") - epoch * F.col("source_size") - epoch_offset * block_words
    )
    return slots.select(
        "shard",
        "slot",
        "origin",
        epoch.alias("epoch"),
        block.alias("block"),
        remaining_words.alias("words"),
    )


def _build_blocks(sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks and return the document spans in each block."""
    shuffled = sizes.where(F.col("size") > 0).withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id")
    )
    bucket = F.shiftright(
        "lot", 64 - shuffle_partitions(sizes.sparkSession).bit_length()
    )
    with_offsets = with_running_sum(
        shuffled.withColumn("lane", bucket),
        "end",
        F.col("size"),
        ["origin"],
        ["lot", "doc_id"],
    )
    doc_start = F.col("end") - F.col("size")
    doc_end = F.col("end")
    block_ids = F.sequence(
        int_divide(doc_start, block_words), int_divide(doc_end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(doc_start, block_start)
    return with_offsets.withColumn("block", F.explode(block_ids)).select(
        "origin",
        "block",
        "doc_id",
        (span_start - block_start).alias("offset"),
        (span_start - doc_start).alias("start"),
        (F.least(doc_end, block_start + block_words) - span_start).alias("length"),
    )
