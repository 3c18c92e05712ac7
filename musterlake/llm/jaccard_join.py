"""An exact Jaccard self-join on word shingles, by the pigeonhole principle over a partitioned universe.

1. Documents with the same shingle set become one class.
2. Every set's segment subsets are counted across the corpus. A set with enough subsets that nobody shares could probe
   just those and find nothing, so it has no partner and drops out. That is most of a corpus.
3. The other sets are indexed by their subsets and by those subsets with one token deleted. Each then allocates its
   probes to the segments with the shortest lists, which steers it around boilerplate.
4. Sets that are sought under the same keys reside together, and a probing set visits each such cell once. There its
   candidates are verified by their exact overlap, and only link counts and a spanning forest leave the task.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterlake.functions.numbers import int_divide
from musterlake.llm.arrays import (
    lengths_to_offsets,
    distinct,
    find_all,
    flatten_lists,
    list_lengths,
    concat_ranges,
    iter_text_chunks,
)
from musterlake.llm.frames import (
    select_id_and_text,
    join_with_auto_broadcast,
    deduplicate_by_id,
    set_default_arrow_batch_size,
    with_tiles,
)
from musterlake.llm.linkage import (
    LINK_COUNT_SCHEMA,
    LinkCounter,
    build_equivalence_classes,
    with_components,
)
from musterlake.llm.segments import Partitioning
from musterlake.llm.shared_subsets import (
    make_owner_id,
    compute_set_fingerprint,
    count_shared_subsets,
)
from musterlake.llm.words import shingle_sets
from musterlake.operators.skew import join_lookup
from musterlake.schemas import quoted
from musterlake.session import materialize, materialize_result

# The bytes of shingle hashes on either side of a tile. Each set counts a little extra, which bounds their number.
TILE_BYTES = 1_500_000
_BYTES_PER_SET = 1024

# Sets are dealt into cells by hash, so a cell is planned with room for chance.
_CELL_FILL_FACTOR = 0.8
_CELLS_PER_GROUP = 64

_ENTRY_BATCH_SIZE = 200_000


def find_jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    *,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links``, linking texts whose shingle sets reach ``threshold``.

    Words lie between ASCII white space, with A-Z lower-cased, and a shingle is ``width`` of them; a shorter text is one
    shingle. ``component_id`` is the smallest id reachable by links, and ``n_links`` counts the documents linked
    directly, copies included. A pair exactly at the threshold is linked.

    A null or blank text has no shingles and links with nothing; a long one is read to its end. Rows without an id are
    left out, and rows that share one count once. Other columns are ignored; an empty table gives no rows.
    """
    partitioning = Partitioning(threshold)
    set_default_arrow_batch_size(docs.sparkSession)
    docs = deduplicate_by_id(select_id_and_text(docs), "doc_id").withColumnRenamed(
        "doc_id", "id"
    )
    return materialize_result(
        docs.sparkSession,
        lambda: _build_duplicate_groups(docs, partitioning, width, tile_bytes),
        "groups",
    )


def remove_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that have the smallest id in their group of ``jaccard_groups``."""
    docs = deduplicate_by_id(docs, "doc_id")
    later = find_jaccard_groups(docs, threshold, width).where(
        F.col("doc_id") != F.col("component_id")
    )
    return join_with_auto_broadcast(
        docs, later.select("doc_id"), "doc_id", "left_anti"
    ).select(*map(quoted, docs.columns))


def _build_duplicate_groups(
    docs: DataFrame, partitioning: Partitioning, width: int, tile_bytes: int
) -> DataFrame:
    profiles = _build_set_profiles(docs, partitioning, width)
    classes = build_equivalence_classes(profiles, "certain_matches")

    sets = _to_shingle_sets(
        join_with_auto_broadcast(
            docs,
            _find_candidate_classes(docs, profiles, classes, partitioning, width),
            "id",
        ),
        width,
    )
    entries = materialize_result(
        docs.sparkSession,
        lambda: _find_matchable_entries(sets, partitioning),
        "entries",
    )
    placed = _assign_cells(entries, _allocate_probes(entries), tile_bytes)
    tiles = with_tiles(placed, F.col("weight"), tile_bytes).join(
        sets.select("id", "copies", "tokens"), "id"
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, partitioning)

    tallies = tiles.groupBy("cell", "tile").applyInArrow(verify, LINK_COUNT_SCHEMA)
    grouped = with_components(
        profiles.select("id", "n_shingles", "fingerprint"), classes, tallies
    )
    return grouped.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def _build_set_profiles(
    docs: DataFrame, partitioning: Partitioning, width: int
) -> DataFrame:
    """Each document's set size and fingerprint, and the subsets that it must share to have a partner in each band."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = list(shingle_sets(chunk["text"], width))
            sizes = [len(tokens) for tokens in sets]
            high, low = np.stack(
                [compute_set_fingerprint(tokens) for tokens in sets], axis=1
            )
            matches = [partitioning.certain_matches(size) for size in sizes]
            columns = [
                chunk["id"],
                sizes,
                high,
                low,
                pa.array(matches, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(
                columns, ["id", "n_shingles", "high", "low", "certain_matches"]
            )

    rows = docs.mapInArrow(
        profile,
        "id long, n_shingles long, high long, low long, certain_matches array<long>",
    )
    fingerprint = F.when(F.col("n_shingles") > 0, F.struct("high", "low"))
    return materialize(
        rows.withColumn("fingerprint", fingerprint).drop("high", "low"), "set_profiles"
    )


def _find_candidate_classes(
    docs: DataFrame,
    profiles: DataFrame,
    classes: DataFrame,
    partitioning: Partitioning,
    width: int,
) -> DataFrame:
    """The classes that share enough subsets to have a partner, and whether that is ``at_home`` or ``as_guest``."""
    shared = count_shared_subsets(
        docs, partitioning, width, profiles.agg(F.sum("n_shingles")).first()[0] or 0
    )
    in_bands = classes.select(
        "*", F.posexplode("certain_matches").alias("is_guest", "needed")
    )
    is_guest = F.col("is_guest")
    unsettled = (
        in_bands.withColumn("owner", make_owner_id(F.col("fingerprint.high"), is_guest))
        .join(shared, "owner")
        .where(F.col("shared") >= F.col("needed"))
        .groupBy("id", "copies")
        .agg(
            F.bool_or(is_guest == 0).alias("at_home"),
            F.bool_or(is_guest == 1).alias("as_guest"),
        )
    )
    return materialize(unsettled, "unsettled_sets")


def _to_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """The rows of ``docs`` with packed shingle hashes, ``tokens``, in place of their text."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            packed = [
                tokens.astype("<u8").tobytes()
                for tokens in shingle_sets(chunk["text"], width)
            ]
            yield chunk.select(["id", "copies", "at_home", "as_guest"]).append_column(
                "tokens", pa.array(packed)
            )

    schema = "id long, copies long, at_home boolean, as_guest boolean, tokens binary"
    return materialize(docs.mapInArrow(shingle, schema), "shingle_sets")


def _iter_index_entries(
    row: dict, partitioning: Partitioning
) -> Iterator[dict[str, np.ndarray]]:
    """A set's subsets and their one-deletion neighbours, in each band. Only a set at home has ``spare_steps``."""
    tokens = np.frombuffer(row["tokens"], "<u8")
    roles = (row["at_home"], partitioning.spare_steps(len(tokens))), (
        row["as_guest"],
        0,
    )
    for band, (is_needed, spare_steps) in zip(partitioning.bands(len(tokens)), roles):
        if is_needed:
            subsets, segments = partitioning.signatures(tokens, band)
            count = len(subsets) + len(tokens)
            yield {
                "id": np.full(count, row["id"]),
                "weight": np.full(count, tokens.nbytes + _BYTES_PER_SET),
                "spare_steps": np.full(count, spare_steps, np.int32),
                "segment": np.append(np.arange(len(subsets)), segments).astype(
                    np.int32
                ),
                "is_deletion": np.arange(count) >= len(subsets),
                "signature": np.append(subsets, subsets[segments] - tokens).view(
                    np.int64
                ),
            }


def _find_matchable_entries(sets: DataFrame, partitioning: Partitioning) -> DataFrame:
    """The index entries that can match another, with the ``subsets`` and ``deletions`` listed under their signature."""

    def joined(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
        )

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for part in _iter_index_entries(row, partitioning):
                held.append(part)
                count += len(part["id"])
            if count >= _ENTRY_BATCH_SIZE:
                yield joined(held)
                held, count = [], 0
        if held:
            yield joined(held)

    schema = "id long, weight long, spare_steps int, segment int, is_deletion boolean, signature long"
    entries = materialize(sets.mapInArrow(expand, schema), "index_entries")
    lengths = F.count_if(~F.col("is_deletion")).alias("subsets"), F.count_if(
        "is_deletion"
    ).alias("deletions")
    lists = (
        entries.groupBy("signature")
        .agg(*lengths)
        .where("subsets >= 1 AND subsets + deletions >= 2")
    )
    return join_lookup(entries, materialize(lists, "list_lengths"), ["signature"])


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """The ``id, key`` of the lists that each set probes, after leaving out its costliest steps.

    A signature's list of subsets has the signature as its key, and its list of deletions the inverted signature.
    Steps that would find nothing are not among ``entries``; they are taken for free.
    """

    def probe(step: Column | int, key: Column, cost: Column) -> Column:
        return F.struct(
            F.lit(step).alias("step"),
            F.when(cost > 0, key).alias("key"),
            cost.alias("cost"),
        )

    signature = F.col("signature")
    subsets = F.col("subsets")
    as_subset = F.array(
        probe(1, signature, subsets - 1),
        probe(2, F.bitwise_not(signature), F.col("deletions")),
    )
    probes = F.when(
        F.col("is_deletion"), F.array(probe(2, signature, subsets))
    ).otherwise(as_subset)
    steps = (
        entries.where(F.col("spare_steps") > 0)
        .repartition("id")
        .select("id", "weight", "spare_steps", "segment", F.inline(probes))
        .where((F.col("cost") > 0) | (F.col("step") == 2))
        .groupBy("id", "weight", "spare_steps", "segment", "step")
        .agg(F.sum("cost").alias("cost"), F.collect_list("key").alias("keys"))
    )

    # A second step is priced with the first, so it is always left out before the first is.
    priced = steps.withColumn(
        "price", F.sum("cost").over(Window.partitionBy("id", "segment").orderBy("step"))
    )
    dearest_first = Window.partitionBy("id").orderBy(
        F.desc("price"), "segment", F.desc("step")
    )
    taken = priced.withColumn("place", F.row_number().over(dearest_first)).where(
        F.col("place") > F.col("spare_steps")
    )
    return materialize(
        taken.select("id", "weight", F.explode("keys").alias("key")), "probes"
    )


def _assign_cells(entries: DataFrame, probes: DataFrame, tile_bytes: int) -> DataFrame:
    """``cell, id, weight, is_visitor, keys``: each sought set in its cell, and each probing set where it must look."""
    key = F.when(F.col("is_deletion"), F.bitwise_not("signature")).otherwise(
        F.col("signature")
    )
    demand = materialize(probes.groupBy("key").count(), "probe_demand")
    residents = _assign_indexed_sets_to_cells(
        join_lookup(entries.select("id", "weight", key.alias("key")), demand, ["key"]),
        tile_bytes,
    )

    # The directory names the 64 cells of a shelf by the bits of one number, so a popular key seldom has several rows.
    listed = residents.select(
        F.explode("keys").alias("key"),
        "shelf",
        F.expr("shiftleft(1L, place)").alias("places"),
    )
    places = F.bit_or("places").alias("places")
    directory = materialize(listed.groupBy("key", "shelf").agg(places), "directory")
    wanted = F.filter(
        F.sequence(F.lit(0), F.lit(_CELLS_PER_GROUP - 1)),
        lambda place: F.bit_get("places", place) == 1,
    )
    visits = (
        join_lookup(probes, directory, ["key"])
        .groupBy("id", "weight", "shelf")
        .agg(places, F.collect_list("key").alias("keys"))
        .select("id", "weight", "shelf", F.explode(wanted).alias("place"), "keys")
    )
    visitors = materialize(visits, "visits").withColumn("is_visitor", F.lit(True))
    everybody = visitors.unionByName(residents.withColumn("is_visitor", F.lit(False)))
    return everybody.withColumn("cell", F.xxhash64("shelf", "place")).drop(
        "shelf", "place"
    )


def _assign_indexed_sets_to_cells(sought: DataFrame, tile_bytes: int) -> DataFrame:
    """Give each set a cell, as a ``place`` on a ``shelf``. A family fills few cells, and none outgrows a tile.

    A set's anchor is the most probed of its ``keys``. It follows the most probed anchor of any set that it lists.
    """
    anchor = F.max(F.struct("count", "key")).alias("anchor")
    anchored = sought.groupBy("id", "weight").agg(
        anchor, F.collect_list("key").alias("keys")
    )
    anchored = materialize(
        anchored.withColumn("key", F.col("anchor.key")), "anchored_sets"
    )

    listings = anchored.select(F.explode("keys").alias("key"), "anchor")
    leaders = listings.groupBy("key").agg(F.max("anchor")["key"].alias("leader"))
    parts = F.ceil(
        F.sum("weight").over(Window.partitionBy("leader"))
        / (_CELL_FILL_FACTOR * tile_bytes)
    )
    anchors = (
        anchored.groupBy("key")
        .agg(F.sum("weight").alias("weight"))
        .join(leaders, "key")
    )
    led = join_lookup(
        anchored,
        materialize(anchors.select("key", "leader", parts.alias("parts")), "anchors"),
        ["key"],
    )
    part = F.pmod(F.hash("id"), F.col("parts"))
    shelf = F.xxhash64("leader", int_divide(part, _CELLS_PER_GROUP))
    place = (part % _CELLS_PER_GROUP).cast("int")
    return materialize(
        led.select("id", "weight", shelf.alias("shelf"), place.alias("place"), "keys"),
        "residents",
    )


def _verify_tile(tile: pa.Table, partitioning: Partitioning) -> pa.Table:
    """Link each visitor with the similar residents that its keys list. A pair is left to its larger set."""
    tally = LinkCounter(tile)
    ids = np.asarray(tile["id"])
    is_visitor = np.asarray(tile["is_visitor"])
    packed = tile["tokens"].to_pylist()
    sizes = np.array([len(tokens) // 8 for tokens in packed])
    vocabulary, tokens = np.unique(
        np.frombuffer(b"".join(packed), "<u8"), return_inverse=True
    )
    token_bounds = lengths_to_offsets(sizes)
    is_held = np.zeros(len(vocabulary), np.int32)

    keys = flatten_lists(tile["keys"])
    key_counts = list_lengths(tile["keys"])
    key_bounds = lengths_to_offsets(key_counts)
    key_rows = np.repeat(np.arange(len(tile)), key_counts)
    listed = np.flatnonzero(~is_visitor[key_rows])
    listed = listed[np.argsort(keys[listed])]
    listed_keys = keys[listed]
    listed_rows = key_rows[listed]

    for visitor in np.flatnonzero(is_visitor):
        size = sizes[visitor]
        found = distinct(
            listed_rows[
                find_all(
                    listed_keys, keys[key_bounds[visitor] : key_bounds[visitor + 1]]
                )[1]
            ]
        )
        is_smaller = (sizes[found] < size) | (sizes[found] == size) & (
            ids[found] < ids[visitor]
        )
        found = found[
            is_smaller & partitioning.is_similar(sizes[found], size, sizes[found])
        ]
        if len(found):
            own = tokens[token_bounds[visitor] : token_bounds[visitor + 1]]
            is_held[own] = 1
            held = is_held[tokens[concat_ranges(token_bounds[found], sizes[found])]]
            is_held[own] = 0
            overlaps = np.add.reduceat(
                held, lengths_to_offsets(sizes[found])[:-1], dtype=np.int32
            ).astype(np.int64)
            partners = found[partitioning.is_similar(overlaps, size, sizes[found])]
            tally.add(np.full(len(partners), visitor), partners)
    return tally.table()
