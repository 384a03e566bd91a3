"""Connected components using alternating large-star and small-star operations.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond" (2014).
The edge count never grows, and a path of any length converges in a polylogarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.joins import lookup_join
from deskpulse.workspace import materialize, create_scratch_folder, scratch_scope


def connected_components(df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node of its component. Roots have no row of their own.

    ``df`` is an undirected edge list with two columns of the same type. Duplicate edges are allowed.
    """
    node_cols = df.columns
    edges = df.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    ).filter("node <> root")
    output_dir = create_scratch_folder(df.sparkSession)
    with scratch_scope(df.sparkSession):
        edges = materialize(edges.distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
        return materialize(edges, folder=output_dir)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges, min_neighbours_df, ["root"], spread_by="node")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = lookup_join(
        edges, _find_min_neighbours(edges), ["node"], spread_by="root", how="inner"
    )
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_lower", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_lower").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees_df.filter("has_lower = 1 AND degree > 1").isEmpty()
