"""K-means on a small number of numeric features, run to convergence.

MLlib's result depends on partitioning, may contain empty clusters and takes dozens of passes. This implementation
aggregates the rows into a bounded grid in one pass, computes initial centres on that grid, and then refines them with
Lloyd iterations over the full dataset, which usually converge in a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The grid covers this many standard deviations around the mean; outliers fall into its edge cells.
GRID_RADIUS = 6
MAX_GRID_CELLS = 2**16
# Convergence threshold: maximum distance, in standard deviations, between a centre and its cluster's mean.
TOLERANCE = 0.005
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class KMeansModel:
    """Cluster centres in original feature units, sorted ascending. Distances divide each feature by its scale."""

    features: tuple[str, ...]
    scales: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...] = ()

    def nearest(self) -> Column:
        """Return a struct of the squared ``distance`` to the nearest centre and its 1-based ``cluster`` ID."""
        candidates = []
        for cluster_id, centre in enumerate(self.centres, 1):
            diffs = [
                (F.col(name) - value) / scale
                for name, value, scale in zip(self.features, centre, self.scales)
            ]
            candidates.append(
                F.struct(
                    sum(d * d for d in diffs).alias("distance"),
                    F.lit(cluster_id).alias("cluster"),
                )
            )
        return F.array_min(
            F.array(*candidates).cast("array<struct<distance:double,cluster:int>>")
        )

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the cluster ID as ``output_col`` and its centre coordinates as ``centre_<feature>``."""
        coordinates = {
            f"centre_{feature}": F.lit([centre[axis] for centre in self.centres]).cast(
                "array<double>"
            )
            for axis, feature in enumerate(self.features)
        }
        assigned_df = df.withColumn(output_col, self.nearest()["cluster"])
        return assigned_df.withColumns(
            {
                key: F.element_at(col, F.col(output_col))
                for key, col in coordinates.items()
            }
        )


def fit_kmeans(
    df: DataFrame, features: Sequence[str], k: int, seed: int = 0
) -> KMeansModel:
    """Fit ``k`` non-empty clusters, or fewer if there are fewer distinct points. Feature values must be finite."""
    means, stddevs = df.agg(
        F.array(*map(F.avg, features)), F.array(*map(F.stddev_pop, features))
    ).first()
    scales = tuple(
        _round_for_determinism(value) if value and math.isfinite(value) else 1.0
        for value in stddevs
    )
    model = KMeansModel(tuple(features), scales)
    if means[0] is None:
        return model

    centres = _init_centres_from_grid(
        df, model, list(map(_round_for_determinism, means)), k, seed
    )
    mean = F.array(*map(F.avg, features)).alias("mean")
    farthest = F.max(F.array("nearest.distance", *features)).alias("farthest")
    for _ in range(MAX_ITERATIONS):
        model = replace(model, centres=tuple(sorted(centres)))
        stats = (
            df.withColumn("nearest", model.nearest())
            .groupBy("nearest.cluster")
            .agg(mean, farthest)
            .collect()
        )
        active_centres = [model.centres[row.cluster - 1] for row in stats]
        distance, *farthest_point = max(row.farthest for row in stats)
        if len(active_centres) < k and distance > 0:
            # Reseed a missing or empty cluster with the point farthest from its nearest centre.
            centres = [*active_centres, tuple(farthest_point)]
            continue
        centres = [tuple(map(_round_for_determinism, row.mean)) for row in stats]
        if (
            np.linalg.norm(np.subtract(centres, active_centres) / scales, axis=1).max()
            <= TOLERANCE
        ):
            return replace(model, centres=tuple(sorted(active_centres)))
    raise RuntimeError(f"K-means did not converge in {MAX_ITERATIONS} steps.")


def _round_for_determinism(value: float) -> float:
    """Round to 10 significant digits, since the last digits of a floating-point sum depend on task order."""
    return float(f"{value:.10g}")


def _init_centres_from_grid(
    df: DataFrame, model: KMeansModel, means: list[float], k: int, seed: int
) -> list[tuple]:
    """Compute initial centres from the row count and mean of each grid cell."""
    num_buckets = max(int(MAX_GRID_CELLS ** (1 / len(means))) - 2, 1)
    buckets = [
        F.width_bucket(
            (F.col(name) - mean) / scale,
            F.lit(-GRID_RADIUS),
            F.lit(GRID_RADIUS),
            num_buckets,
        )
        for name, mean, scale in zip(model.features, means, model.scales)
    ]
    cell_cols = [f"cell_{axis}" for axis in range(len(buckets))]
    grid = (
        df.groupBy(*(bucket.alias(name) for bucket, name in zip(buckets, cell_cols)))
        .agg(
            F.count("*").alias("weight"),
            *(F.avg(name).alias(name) for name in model.features),
        )
        .toArrow()
        .sort_by([(name, "ascending") for name in cell_cols])
    )
    points = (
        np.column_stack([grid[name].to_numpy() for name in model.features])
        / model.scales
    )
    centres = _weighted_kmeans(
        points, grid["weight"].to_numpy(), k, np.random.default_rng(seed)
    )
    return [
        tuple(map(_round_for_determinism, centre)) for centre in centres * model.scales
    ]


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Cluster weighted points using k-means++ seeding (Arthur and Vassilvitskii, 2007) and Lloyd iterations."""

    def squared_distances(centres: list[np.ndarray]) -> np.ndarray:
        return np.array([((points - centre) ** 2).sum(axis=1) for centre in centres])

    centres, sampling_weights = [], weights
    while len(centres) < k and 0 < sampling_weights.sum() < math.inf:
        centres.append(rng.choice(points, p=sampling_weights / sampling_weights.sum()))
        sampling_weights = weights * squared_distances(centres).min(axis=0)
    prev_labels = None
    for _ in range(MAX_ITERATIONS):
        labels = squared_distances(centres).argmin(axis=0)
        if np.array_equal(labels, prev_labels):
            break
        masks = [labels == cluster for cluster in np.unique(labels)]
        centres, prev_labels = [
            np.average(points[mask], axis=0, weights=weights[mask]) for mask in masks
        ], labels
    return np.array(centres)
