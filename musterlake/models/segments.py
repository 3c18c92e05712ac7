"""K-means clustering of employees by pay and tenure."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from musterlake.clock import REPORTING_CLOCK, RunClock
from musterlake.operators.quantiles import histogram
from musterlake.plans.silver import read_silver, filter_finite_pay

# Stop iterating once at most this fraction of employees would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.01
MAX_ITERATIONS = 100

# Initial centroids come from a grid over asinh of the z-scores. A z-score is bounded by the square root of
# the row count, so the grid has under 350,000 cells for any table, and a few thousand in practice.
_CELLS_PER_UNIT = 16
_NUM_RESTARTS = 8
_ITERATIONS_PER_RESTART = 40


def segment_workforce(
    silver: DataFrame, clock: RunClock, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each employee a ``segment``, numbered from 1 by ascending pay.

    The features are the z-scores of log salary and log tenure. K-means is restarted several times on a small grid
    summary of the points. The best result is then refined on the full dataset, which takes only a pass or two.
    """
    tenure_days = F.datediff(clock.today, "hire_date").alias("tenure_days")
    employees = filter_finite_pay(silver).select("employee_id", "salary", tenure_days)
    z_scores = dict(
        zip("xy", _standardize(employees, [F.log("salary"), F.log1p("tenure_days")]))
    )
    points = histogram(employees, "salary", "tenure_days").withColumns(z_scores)
    cell_keys = [F.rint(F.asinh(axis) * _CELLS_PER_UNIT) for axis in "xy"]
    grid = _compute_group_means(points, *cell_keys)
    if not len(grid):
        return employees.withColumn("segment", F.lit(1))
    centroids = _refine_centroids(
        points,
        _initialize_centroids(grid, num_segments, np.random.default_rng(seed)),
        num_segments,
    )
    return employees.withColumns(z_scores).select(
        *employees.columns, (_nearest_centroid_index(centroids) + 1).alias("segment")
    )


def _standardize(df: DataFrame, values: list[Column]) -> list[Column]:
    """Scale each column to mean 0 and variance 1 over ``df``. Constant columns become 0."""
    moments = df.agg(
        *[
            F.struct(F.avg(v), F.when(F.min(v) < F.max(v), F.stddev_pop(v)))
            for v in values
        ]
    ).first()
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(values, moments)
    ]


def _compute_group_means(points: DataFrame, *group_cols: Column) -> np.ndarray:
    """Return one row per group, sorted by key, with the group keys, mean x, mean y and employee count."""
    weight = F.col("frequency")
    means = [
        (F.sum(F.col(axis) * weight) / F.sum(weight)).alias(f"mean_{axis}")
        for axis in "xy"
    ]
    keys = {f"group_{index}": group_col for index, group_col in enumerate(group_cols)}
    table = points.withColumns(keys).groupBy(*keys).agg(*means, F.sum(weight)).toArrow()
    sorted_table = table.sort_by([(key, "ascending") for key in keys])
    return np.column_stack(
        [column.to_numpy().astype(float) for column in sorted_table.columns]
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's index (``number``)."""
    candidates = []
    for index, (x, y) in enumerate(centroids.tolist()):
        dx, dy = F.col("x") - x, F.col("y") - y
        candidates.append(
            F.struct(
                (dx * dx + dy * dy).alias("distance"), F.lit(index).alias("number")
            )
        )
    return F.array_min(F.array(*candidates))


def _nearest_centroid_index(centroids: np.ndarray) -> Column:
    return _nearest_centroid(centroids)["number"]


def _initialize_centroids(
    grid: np.ndarray, num_segments: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-cost centroids from several weighted k-means++ runs on the grid cells."""
    cells, weights = grid[:, -3:-1], grid[:, -1]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < num_segments and sampling_weights.sum() > 0:
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(_ITERATIONS_PER_RESTART):
            centroids = _weighted_means(
                squared_distances(centroids).argmin(axis=1), cells, weights
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(_NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _weighted_means(
    labels: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            np.average(points[labels == i], axis=0, weights=weights[labels == i])
            for i in np.unique(labels)
        ]
    )


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points and return the centroids, sorted by their clusters' mean pay."""
    for _ in range(MAX_ITERATIONS):
        if len(centroids) < num_segments:
            max_distance, *farthest_point = points.agg(
                F.max(F.struct(_nearest_centroid(centroids)["distance"], "x", "y"))
            ).first()[0]
            if max_distance > 0:
                centroids = np.vstack([centroids, farthest_point])
                continue
        cluster_stats = _compute_group_means(points, _nearest_centroid_index(centroids))
        means = cluster_stats[:, 1:3]
        had_empty_cluster = len(cluster_stats) < len(centroids)
        centroids = centroids[cluster_stats[:, 0].astype(int)]
        if had_empty_cluster:
            continue
        num_reassigned = (
            points.where(
                _nearest_centroid_index(centroids) != _nearest_centroid_index(means)
            )
            .agg(F.sum("frequency"))
            .first()[0]
        )
        if (num_reassigned or 0) <= CONVERGENCE_THRESHOLD * cluster_stats[:, -1].sum():
            return centroids[np.lexsort((means[:, 1], means[:, 0]))]
        centroids = means
    raise ArithmeticError(f"the segments did not settle within {MAX_ITERATIONS} passes")


def workforce_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current export into five segments, as an alternative to the fixed bands and categories."""
    return segment_workforce(read_silver(spark, data_dir), REPORTING_CLOCK)
