"""Buyer segmentation by purchase frequency and mean purchase amount.

Each buyer is a 2D point, so one aggregation reduces any number of buyers to a histogram of
bounded size. Weighted k-means on the cell means, where restarts are cheap, gives the initial
centres. Spark then refines them over all buyers, converging in a few passes thanks to the good
initialisation. MLlib's initialisation ignores weights, so a few outliers can take up whole segments.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    array_position,
    asinh,
    avg,
    col,
    count,
    count_if,
    floor,
    hypot,
    lit,
    log,
    stddev_pop,
    var_pop,
)

from tillhouse.schema import BUYER_FIELDS
from tillhouse.sources.workspace import materialize

SEGMENTS = 5

# Histogram resolution near the mean; cells widen with distance from it. Even a trillion
# buyers produce fewer than 1,000 cells per axis.
_CELLS_PER_DEVIATION = 32
# Refinement stops once a pass reassigns at most this fraction of the buyers.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_PASSES = 40

_RESTARTS = 10
_MAX_ITERATIONS = 200
_SEED = 1


def segment_buyers(purchases: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Return one row per buyer with ``purchase_count``, ``mean_amount`` and a zero-based ``segment``.

    Segments are k-means clusters of the two log-transformed, standardised features, numbered
    by ascending purchase frequency. Amounts must be finite and positive.
    """
    buyers = materialize(
        purchases.groupBy(*BUYER_FIELDS).agg(
            count("*").alias("purchase_count"), avg("totalamount").alias("mean_amount")
        ),
        "buyers",
    )
    points = _standardise(buyers, {"x": log("purchase_count"), "y": log("mean_amount")})
    cells = _histogram(points)
    initial_centres = (
        _fit_centres(cells[:, :2], cells[:, 2], min(num_segments, len(cells)))
        if len(cells)
        else np.zeros((1, 2))
    )
    centres = _refine_centres(points, initial_centres.tolist(), num_segments)
    return points.select(*buyers.columns, _nearest_centre(centres).alias("segment"))


def _standardise(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    stats = df.agg(
        *(array(avg(value), stddev_pop(value)) for value in features.values())
    ).first()
    return df.withColumns(
        {
            name: (value - mean) / stddev if stddev else lit(0.0)
            for (name, value), (mean, stddev) in zip(features.items(), stats)
        }
    )


def _histogram(points: DataFrame) -> np.ndarray:
    """Return one ``(mean x, mean y, buyer count)`` row per non-empty histogram cell."""
    cell_keys = [floor(asinh(axis) * _CELLS_PER_DEVIATION) for axis in "xy"]
    cells = points.groupBy(*cell_keys).agg(
        array(avg("x"), avg("y"), count("*")).alias("summary")
    )
    return np.array(
        sorted(row.summary for row in cells.collect()), dtype=float
    ).reshape(-1, 3)


def _refine_centres(
    points: DataFrame, centres: list[list[float]], k: int
) -> list[list[float]]:
    """Run Lloyd's algorithm on all points, splitting the highest-inertia cluster while there are fewer than ``k``."""
    point, prev_centres = array("x", "y"), None
    for _ in range(_MAX_PASSES):
        is_reassigned = (
            lit(True)
            if prev_centres is None
            else _nearest_centre(prev_centres) != _nearest_centre(centres)
        )
        cluster_stats = points.groupBy(_nearest_centre(centres)).agg(
            array(avg("x"), avg("y")).alias("mean"),
            array_distinct(array(F.min(point), F.max(point))).alias("extremes"),
            (count("*") * (var_pop("x") + var_pop("y"))).alias("scatter"),
            (count_if(is_reassigned) - _CONVERGENCE_TOLERANCE * count("*")).alias(
                "excess_moves"
            ),
        )
        clusters = sorted(
            cluster_stats.collect(),
            key=lambda cluster: (len(cluster.extremes), cluster.scatter, cluster.mean),
        )
        if clusters and len(clusters) < k and len(clusters[-1].extremes) > 1:
            prev_centres = None
            centres = [cluster.mean for cluster in clusters[:-1]] + clusters[
                -1
            ].extremes
        elif sum(cluster.excess_moves for cluster in clusters) > 0:
            prev_centres = centres
            centres = [cluster.mean for cluster in clusters]
        else:
            break
    return centres


def _fit_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means several times with k-means++ initialisation and return the lowest-inertia centres."""
    rng = np.random.default_rng(_SEED)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, 2))
        sampling_weights = weights
        while len(centres) < k:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            member_weights = (
                squared_distances(centres).argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            cluster_sizes = member_weights.sum(axis=1, keepdims=True)
            new_centres = np.divide(
                member_weights @ points,
                cluster_sizes,
                out=centres.copy(),
                where=cluster_sizes > 0,
            )
            if np.array_equal(new_centres, centres):
                break
            centres = new_centres
        return centres

    return min(
        (run_kmeans() for _ in range(_RESTARTS)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=1),
    )


def _nearest_centre(centres: list[list[float]]) -> Column:
    distances = array(*(hypot(col("x") - x, col("y") - y) for x, y in sorted(centres)))
    return (array_position(distances, array_min(distances)) - 1).cast("int")
