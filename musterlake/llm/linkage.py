"""Compute link counts and connected components from verified links without materializing the pairs.

Identical items form an equivalence class and are compared once. Each task aggregates its links into a count per class
and one edge to the smallest class in the same local component. These edges are then merged across tasks with the
connect-shortcut-alter algorithm of Liu and Tarjan (SOSA 2019), which takes a polylogarithmic number of iterations.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterlake.operators.skew import join_lookup
from musterlake.session import materialize

LINK_COUNT_SCHEMA = "id long, n_links long, parent long"


class LinkCounter:
    """Counts links between the rows of one tile, which has ``id`` and ``copies``. A class may appear in several rows."""

    def __init__(self, tile: pa.Table) -> None:
        self._ids, first_rows, self._class_of = np.unique(
            tile["id"], return_index=True, return_inverse=True
        )
        self._copies = np.asarray(tile["copies"])[first_rows]
        self._links = np.zeros(len(self._ids), np.int64)
        self._roots = np.arange(len(self._ids))

    def add(self, left_rows: np.ndarray, right_rows: np.ndarray) -> None:
        left = self._class_of[left_rows]
        right = self._class_of[right_rows]
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while (roots_differ := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[roots_differ]]
            right = self._roots[right[roots_differ]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def table(self) -> pa.Table:
        has_links = self._links > 0
        columns = {
            "id": self._ids,
            "n_links": self._links,
            "parent": self._ids[self._roots],
        }
        return pa.table({name: values[has_links] for name, values in columns.items()})


def build_equivalence_classes(items: DataFrame, *shared_cols: str) -> DataFrame:
    """Materialize one row per non-null ``fingerprint`` with its minimum ``id``, ``copies`` count and ``shared_cols``."""
    classes = items.where(F.col("fingerprint").isNotNull()).groupBy("fingerprint")
    shared_aggs = [F.first(name).alias(name) for name in shared_cols]
    return materialize(
        classes.agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), *shared_aggs
        ),
        "classes",
    )


def with_components(
    items: DataFrame, classes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``items``. Items in the same class count as linked to each other."""
    link_counts = materialize(link_counts, "link_tallies")
    roots = find_connected_components(link_counts.select("id", "parent"))
    cross_class_counts = link_counts.groupBy("id").agg(
        F.sum("n_links").alias("outside")
    )
    linked_classes = (
        classes.join(cross_class_counts, "id", "left")
        .join(roots, "id", "left")
        .select(
            "fingerprint",
            (F.coalesce("outside", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("parent", "id").alias("component_id"),
        )
        .where(F.col("n_links") > 0)
    )
    joined = join_lookup(
        items, materialize(linked_classes, "linked_classes"), ["fingerprint"], "left"
    )
    return joined.fillna(0, ["n_links"]).withColumn(
        "component_id", F.coalesce("component_id", "id")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Reduce ``id, parent`` edges to one per non-root id, pointing to the smallest id in its component."""
    edges = _orient_edges(edges, F.col("id"), F.col("parent"))
    while True:
        min_parents = materialize(
            edges.groupBy("id").agg(F.min("parent").alias("lowest")), "lowest_parents"
        )
        with_min_parent = join_lookup(edges, min_parents, ["id"])
        with_grandparent = join_lookup(
            with_min_parent,
            min_parents.toDF("parent", "above"),
            ["parent"],
            "left",
            keys_as_in=edges,
        )

        # Shortcut each id's minimum edge to its grandparent. Rewire every other edge to the parents of its endpoints.
        is_min_edge = F.col("parent") == F.col("lowest")
        src = F.when(is_min_edge, F.col("id")).otherwise(F.col("lowest"))
        has_changed = (~is_min_edge | F.col("above").isNotNull()).alias("has_moved")
        next_edges = materialize(
            _orient_edges(
                with_grandparent, src, F.coalesce("above", "parent"), has_changed
            ),
            "edges",
        )
        if not next_edges.where("has_moved").count():
            return min_parents.toDF("id", "parent")
        edges = next_edges.drop("has_moved")


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, *extra_cols: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("id"), F.least(src, dst).alias("parent")
    return edges.where(src != dst).select(*endpoints, *extra_cols)
