"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration labels every vertex with the lowest-hash id among itself and its neighbours, then merges vertices
with the same label. Even a long path graph halves in size on average, so the number of iterations is logarithmic.
A fully contracted component has no edges left and adds no cost to later iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterlake.operators.skew import join_lookup
from musterlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return materialized ``vertex, component`` rows for every vertex connected to another vertex.

    ``edges`` is a two-column edge list. Each component is identified by an arbitrary one of its vertices.
    """
    graph = _materialize_graph(edges.toDF("left", "right"))
    label_mappings: list[DataFrame] = []
    while not label_mappings or not graph.isEmpty():
        label_mappings.append(_choose_component_labels(graph, seed=len(label_mappings)))
        graph = _materialize_graph(
            _relabel_vertices(graph, label_mappings[-1], "left", "right")
        )

    # Later mappings are smaller, so composing them in reverse order keeps the joins small.
    components = label_mappings.pop()
    while label_mappings:
        components = materialize(
            _relabel_vertices(label_mappings.pop(), components, "component"),
            "components",
        )
    return components


def _materialize_graph(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("left") != F.col("right"))
    undirected = non_loop_edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize(undirected.distinct(), "edges")


def _choose_component_labels(graph: DataFrame, seed: int) -> DataFrame:
    ranked = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in graph.columns
    ]
    candidates = graph.select(
        F.explode(F.array("left", "right")).alias("vertex"),
        F.least(*ranked).alias("offer"),
    )
    return materialize(
        candidates.groupBy("vertex").agg(F.min("offer")["name"].alias("component")),
        "names",
    )


def _relabel_vertices(
    df: DataFrame, label_mapping: DataFrame, *columns: str
) -> DataFrame:
    relabelled = df
    for column in columns:
        joined = join_lookup(
            relabelled,
            label_mapping.toDF(column, "new_name"),
            [column],
            "left",
            keys_as_in=df,
        )
        relabelled = joined.withColumn(column, F.coalesce("new_name", column)).select(
            df.columns
        )
    return relabelled
