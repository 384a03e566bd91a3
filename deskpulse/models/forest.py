"""Random Cut Forest on Spark: sampling, parallel training, calibration, scoring and versioned storage."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskpulse.functions.numbers import is_finite
from deskpulse.models.cut_trees import FlatTrees, flatten, grow_tree, score_batches
from deskpulse.operators.keyed import top_n_per_key
from deskpulse.operators.quantiles import weighted_quantile
from deskpulse.operators.rows import evaluate_once, spread
from deskpulse.sinks.tables import Table
from deskpulse.workspace import cached

TREES = 50
SAMPLE_SIZE = 256
# Scores are scaled so that this fraction of the training rows is at or below the alert threshold.
CALIBRATION_LEVEL = 0.99
ALERT_THRESHOLD = 2.0
# Every task holds the forest in memory, so cap it at half a million nodes of about 100 bytes each.
MAX_SAMPLED_POINTS = 2**18

_NODE_ORDER = [("tree_id", "ascending"), ("node_id", "ascending")]


@dataclass(frozen=True)
class Forest:
    """A trained forest. ``nodes`` is sorted by tree and node; ``raw_threshold`` is the raw score that maps to 2.0."""

    nodes: pa.Table
    features: tuple[str, ...]
    trees: int
    sample_size: int
    seed: int
    raw_threshold: float = 1.0
    version: int = 0

    @cached_property
    def shipped(self) -> Broadcast:
        """The flattened trees, broadcast to the executors once and reused across micro-batches."""
        return SparkContext.getOrCreate().broadcast(
            tuple(flatten(self.nodes, self.features))
        )


def node_schema(features: Sequence[str]) -> str:
    """Return the DDL schema for forest nodes. The cut columns are null for leaves, and ``parent_id`` for roots."""
    bound_cols = ", ".join(f"{name}_min double, {name}_max double" for name in features)
    id_cols = "tree_id int, node_id bigint, parent_id bigint"
    return f"{id_cols}, point_count bigint, {bound_cols}, cut_feature string, cut_value double"


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str],
    trees: int = TREES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> Forest:
    """Train an uncalibrated forest, fitting each tree on a uniform sample of the rows with finite features.

    Rows are sampled by a hash of ``id_cols``, so the result is independent of row order and partitioning.
    """
    if min(trees, sample_size) < 1 or trees * sample_size > MAX_SAMPLED_POINTS:
        raise ValueError(
            f"trees * sample_size must lie between 1 and {MAX_SAMPLED_POINTS}."
        )
    schema = StructType.fromDDL(node_schema(features))
    arrow_schema = to_arrow_schema(schema)

    def fit_tree(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree_id"][0].as_py()
        counts = Counter(zip(*(sample[name].to_pylist() for name in features)))
        nodes = grow_tree(counts, features, random.Random(f"{seed}/{tree_id}"))
        return pa.table([[tree_id] * len(nodes), *zip(*nodes)], schema=arrow_schema)

    samples = _draw_samples(
        df.where(is_finite(*features)), features, id_cols, trees, sample_size, seed
    )
    nodes = (
        samples.groupBy("tree_id")
        .applyInArrow(fit_tree, schema)
        .toArrow()
        .sort_by(_NODE_ORDER)
    )
    return Forest(nodes, tuple(features), trees, sample_size, seed)


def calibrate(
    forest: Forest, df: DataFrame, quantile: float = CALIBRATION_LEVEL
) -> Forest:
    """Scale the forest so that the given ``quantile`` of its scores over all of ``df`` equals the alert threshold."""
    point_counts = (
        df.where(is_finite(*forest.features)).groupBy(*forest.features).count()
    )
    unscaled = replace(forest, raw_threshold=ALERT_THRESHOLD)
    with cached(score_rows(point_counts, unscaled).select("score", "count")) as scores:
        raw_threshold = weighted_quantile(
            scores, "score", "count", quantile, bounds=(0.0, 1.0)
        )
    return replace(forest, raw_threshold=raw_threshold or 1.0)


def score_rows(df: DataFrame, forest: Forest) -> DataFrame:
    """Add a ``score`` column: null if any feature is null or non-finite, otherwise 0 if the forest is empty."""
    df = spread(df, forest.features, costly=True)
    broadcast_trees = forest.shipped
    raw_threshold = forest.raw_threshold

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for raw_scores in score_batches(FlatTrees(*broadcast_trees.value), batches):
            yield pa.array(raw_scores / raw_threshold * ALERT_THRESHOLD)

    return evaluate_once(
        df, score=F.when(is_finite(*forest.features), score(F.struct(*forest.features)))
    )


class ForestStore:
    """Versioned storage for a forest. Each version's nodes, parameters and calibration are committed atomically."""

    _PARAMETERS = {
        "trees": "int",
        "sample_size": "int",
        "seed": "bigint",
        "raw_threshold": "double",
    }

    def __init__(self, spark: SparkSession, path: str, features: Sequence[str]):
        parameter_cols = ", ".join(
            f"{name} {data_type}" for name, data_type in self._PARAMETERS.items()
        )
        self.table = Table(spark, path, f"{node_schema(features)}, {parameter_cols}")
        self._features = tuple(features)
        self._loaded: Forest | None = None

    def save(self, forest: Forest, label: str = "") -> None:
        """Save ``forest`` as the latest version."""
        parameters = {name: F.lit(getattr(forest, name)) for name in self._PARAMETERS}
        self.table.replace(
            self.table.spark.createDataFrame(forest.nodes).withColumns(parameters),
            label,
        )

    def nodes(self) -> DataFrame:
        """Return the nodes of the latest version."""
        return self.table.read().drop(*self._PARAMETERS)

    def load(self) -> Forest | None:
        """Load the latest version, or return None if there is none. The result is cached until the version changes."""
        commits = self.table.commits()
        if commits and (
            self._loaded is None or self._loaded.version != commits[-1].number
        ):
            saved = self.table.read().toArrow().sort_by(_NODE_ORDER)
            parameters = (
                [saved[name][0].as_py() for name in self._PARAMETERS]
                if len(saved)
                else [0, 0, 0, 1.0]
            )
            nodes = saved.drop_columns(list(self._PARAMETERS))
            self._loaded = Forest(
                nodes, self._features, *parameters, version=commits[-1].number
            )
        return self._loaded


def _draw_samples(
    df: DataFrame,
    features: Sequence[str],
    id_cols: Sequence[str],
    trees: int,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample rows using a hash ring: each tree has a position on the ring and takes the rows that follow it.

    Only rows close enough to a tree's position (about twice as many as needed) are shuffled. Samples overlap only if
    there are too few rows for all trees.
    """
    max_distance = trees * min(1.0, (2 * sample_size + 100) / max(df.count(), 1))
    row_pos = F.pmod(
        F.xxhash64(F.lit(seed).cast("bigint"), *id_cols) / 2.0**64 * trees, F.lit(trees)
    )
    tree_pos = F.floor("place") - F.col("marks_passed")
    candidates = (
        df.select(*features, row_pos.alias("place"))
        .withColumn(
            "marks_passed",
            F.explode(F.sequence(F.lit(0), F.lit(math.ceil(max_distance) - 1))),
        )
        .withColumns(
            {
                "tree_id": F.pmod(tree_pos, F.lit(trees)).cast("int"),
                "distance": F.col("place") - tree_pos,
            }
        )
        .where(F.col("distance") <= max_distance)
        .repartition(
            min(trees, df.sparkSession.sparkContext.defaultParallelism), "tree_id"
        )
    )
    return top_n_per_key(
        candidates, ["tree_id"], ["distance", *features], sample_size
    ).select("tree_id", *features)
