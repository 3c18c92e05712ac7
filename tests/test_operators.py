"""Test generic operators against brute-force results, using a hot key that holds a third of the rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from musterlake.operators.components import connected_components
from musterlake.operators.dominance import count_dominating
from musterlake.operators.expectations import (
    DROP,
    FAIL,
    Expectation,
    RuleViolation,
    enforce,
    count_rule_outcomes,
    downgrade_fail_rules,
)
from musterlake.operators.linear import fit_label_effects
from musterlake.operators.near_matches import find_ids_within_one_edit
from musterlake.operators.ordered import order_groups
from musterlake.operators.quantiles import exact_quantiles, histogram
from musterlake.operators.skew import cluster_for_write, join_lookup
from musterlake.session import (
    materialize,
    materialize_result,
    settings,
    create_small_dataframe,
)
from tests.helpers import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def skewed(spark):
    rng = Random(1)
    keys = ["hot"] * 10 + [None] * 5 + [f"key {number}" for number in range(15)]
    rows = [
        (rng.choice(keys), rng.randrange(5), n, rng.choice([None, 1, 2, 3]))
        for n in range(3_000)
    ]
    return create_small_dataframe(
        spark, rows, "key string, day int, serial int, value int"
    )


@pytest.mark.parametrize(
    "keys, slice_rows",
    [(["key"], 1), (["key"], 200), (["key"], 10_000), (["key", "day"], 100)],
)
def test_sliced_windows_match_native_windows(skewed, keys, slice_rows):
    actual_df = (
        order_groups(skewed, keys, ["day", "serial"], slice_rows=slice_rows)
        .with_previous("before", "value")
        .where(~F.col("value").eqNullSafe(F.col("before.value")))
        .with_next("after", "serial")
        .with_sums(running={"so_far": F.col("day")}, whole={"overall": F.col("serial")})
        .rows
    )
    ordered_window = Window.partitionBy(*keys).orderBy("day", "serial")
    expected_df = (
        skewed.withColumn("before", F.lag(F.struct("value")).over(ordered_window))
        .where(~F.col("value").eqNullSafe(F.col("before.value")))
        .withColumn("after", F.lead(F.struct("serial")).over(ordered_window))
        .withColumn("so_far", F.sum("day").over(ordered_window))
        .withColumn("overall", F.sum("serial").over(Window.partitionBy(*keys)))
    )
    assert_same_rows(actual_df, expected_df)


def test_hot_key_is_split_when_leading_sort_column_is_constant(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = (
        spark.range(90_000)
        .select(key.alias("key"), F.lit(0).alias("day"), "id")
        .repartition("key")
    )
    groups = order_groups(df, ["key"], ["day", "id"])
    max_window_rows = (
        groups.sliced.groupBy(*groups.lanes).count().agg(F.max("count")).first()[0]
    )
    assert max_window_rows < 3_000


def test_heavily_duplicated_rows_are_optionally_deduplicated_before_windowing(spark):
    df = spark.range(9_000).select(
        F.lit("hot").alias("key"), F.greatest("id", F.lit(3_000)).alias("serial")
    )
    assert (
        order_groups(df, ["key"], ["serial"], copies_are_spare=True).rows.count()
        == 6_000
    )
    assert order_groups(df, ["key"], ["serial"]).rows.count() == 9_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_regular_join(spark, skewed, how):
    lookup_df = create_small_dataframe(
        spark,
        [("hot", 1), ("key 3", 2), (None, 3), ("unused", 4)],
        "key string, found int",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actual_df = join_lookup(skewed, lookup_df, ["key"], how)
        assert "_salt" in get_executed_plan(actual_df)
        assert_same_rows(actual_df, skewed.join(lookup_df, "key", how))


def test_cluster_for_write_splits_only_hot_key_even_with_identical_rows(spark):
    df = spark.range(0, 1_200_000, numPartitions=12).select(
        F.greatest(F.col("id") % 60 - 30, F.lit(0)).alias("key")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        key_partitions = (
            cluster_for_write(df, ["key"], 1_200_000)
            .select("key", F.spark_partition_id())
            .distinct()
            .collect()
        )
    partition_counts = Counter(key for key, _ in key_partitions)
    assert partition_counts.pop(0) > 2 and set(partition_counts.values()) == {1}


def test_quantiles_match_numpy(spark):
    rng = Random(2)
    rows = [("hot", rng.uniform(-5, 5)) for _ in range(3_000)]
    rows += [("ties", float(rng.randrange(3))) for _ in range(500)] + [
        ("one", 7.0),
        (None, 1.0),
        (None, 2.0),
    ]
    probabilities = {"lowest": 0.0, "tenth": 0.1, "median": 0.5, "highest": 1.0}
    histogram_df = histogram(
        create_small_dataframe(spark, rows, "key string, value double"), "key", "value"
    )
    actual = exact_quantiles(histogram_df, ["key"], "value", probabilities).collect()
    assert len(actual) == 4
    for key, count, *quantiles in actual:
        values = [value for row_key, value in rows if row_key == key]
        assert count == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-12
        )


@pytest.mark.parametrize(
    "days", [[7], range(16), range(17), [-25_567, *range(19_000, 19_300), 47_481]]
)
def test_dominance_counts_match_brute_force(spark, days):
    rng = Random(3)
    rows = [
        (n, rng.choice("aab"), rng.choice(days), float(rng.randrange(40)))
        for n in range(1_500)
    ]
    df = create_small_dataframe(spark, rows, "n long, key string, day int, pay double")
    expected = Counter(
        a[0]
        for a, b in product(rows, rows)
        if b[1] == a[1] and b[2] > a[2] and b[3] > a[3]
    )
    assert (
        dict(count_dominating(df, "n", ["key"], F.col("day"), F.col("pay")).collect())
        == expected
    )


def test_connected_components_of_long_chain_star_and_ring(spark):
    chain = [(f"chain {n}", f"chain {n + 1}") for n in range(600)]
    star = [("star", f"star {n}") for n in range(300)]
    ring = [
        ("ring a", "ring b"),
        ("ring b", "ring c"),
        ("ring c", "ring a"),
        ("ring b", "ring a"),
        ("alone", "alone"),
    ]
    members = defaultdict(list)
    edges_df = create_small_dataframe(spark, chain + star + ring, "a string, b string")
    for vertex, component in connected_components(edges_df).collect():
        members[component].append(vertex.split()[0])
    assert sorted(members.values()) == [["chain"] * 601, ["ring"] * 3, ["star"] * 301]


def test_fuzzy_matching_matches_brute_force(spark):
    def edit_distance(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        return min(
            edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
            edit_distance(a[1:], b) + 1,
            edit_distance(a, b[1:]) + 1,
        )

    rng = Random(4)
    texts = ["".join(rng.choices("ab𐀀", k=rng.randint(1, 4))) for _ in range(60)] + [
        "aab"
    ] * 30
    rows = [(rng.randrange(70), rng.randrange(2), text) for text in texts]
    expected = {}
    for (id_a, block_a, text_a), (id_b, block_b, text_b) in combinations(
        sorted(rows), 2
    ):
        if id_a != id_b and block_a == block_b and edit_distance(text_a, text_b) <= 1:
            expected[id_a, id_b] = min(
                edit_distance(text_a, text_b), expected.get((id_a, id_b), 1)
            )
    words_df = create_small_dataframe(spark, rows, "n int, block int, word string")
    actual_df = find_ids_within_one_edit(
        words_df, "n", ["block"], "word", ids_per_tile=4
    )
    assert sorted(actual_df.collect()) == sorted(
        (*pair, distance) for pair, distance in expected.items()
    )


@pytest.mark.parametrize(
    "heaviest, stand_in_cells", [(10, 55), (10**9, 60), (10**9, 50)]
)
def test_label_effects_match_dense_ridge_regression_across_weight_scales(
    spark, heaviest, stand_in_cells
):
    rng = np.random.default_rng(5)
    labels = [
        (str(number % 12), str(number % 12 // 3 + number % 5 // 4), "")
        for number in range(60)
    ]
    targets = rng.normal(size=60)
    weights = np.ceil(heaviest ** rng.random(60))
    rows = [
        (*cell_labels, target, weight)
        for cell_labels, target, weight in zip(labels, targets, weights)
    ]
    cells_df = create_small_dataframe(
        spark, rows, "a string, b string, c string, target double, weight double"
    ).coalesce(1)
    actual = fit_label_effects(cells_df, ["a", "b", "c"], 10, stand_in_cells).collect()

    design = np.array(
        [
            [cell_labels["abc".index(row.factor)] == row.label for row in actual]
            for cell_labels in labels
        ],
        float,
    )
    expected = np.linalg.solve(
        design.T * weights @ design + 10 * np.eye(len(actual)),
        design.T * weights @ targets,
    )
    assert [row.effect for row in actual] == pytest.approx(expected, abs=1e-6)


def test_cross_join_is_rejected_when_materialized(spark):
    with pytest.raises(AssertionError, match="would not scale"):
        materialize(spark.range(2).join(spark.range(2).toDF("other")), "pairs")


def test_intermediate_files_are_deleted_after_result_is_materialized(spark):
    def build_result():
        intermediate_files.extend(
            (intermediate_df := materialize(spark.range(3), "step")).inputFiles()
        )
        return intermediate_df

    intermediate_files = []
    existing_df = materialize(spark.range(1), "earlier")
    assert (
        materialize_result(spark, build_result, "result").count() == 3
        and existing_df.count() == 1
    )
    assert intermediate_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in intermediate_files
    )


def test_each_rule_checks_all_rows_and_treats_null_as_violation(spark):
    df = create_small_dataframe(spark, [(1,), (5,), (None,)], "n int")
    rules = [
        Expectation("small", F.col("n") < 3, DROP),
        Expectation("given", F.col("n") > 0, FAIL),
    ]
    with pytest.raises(RuleViolation) as exc_info:
        enforce(df, rules)
    assert exc_info.value.broken == {"given": 1}

    enforced = enforce(df, downgrade_fail_rules(rules))
    assert (enforced.kept.collect(), enforced.checked) == ([(1,)], 3)
    assert enforced.counts.collect() == [
        ("small", "drop", 1, 2),
        ("given", "warn", 2, 1),
    ]


def test_empty_rule_list_returns_no_counts(spark):
    assert count_rule_outcomes(spark.range(3), []).collect() == []
