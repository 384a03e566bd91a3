"""Table partitioning strategies that let a micro-batch read only the partitions it can affect."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse import folders
from deskpulse.sinks.tables import DEFINITION_FILE, Table
from deskpulse.workspace import get_input_bytes

TARGET_BUCKET_BYTES = 8 * 2**20
MIN_BUCKETS, MAX_BUCKETS = 4, 4_096


def week_partition_expr(time_col: str) -> str:
    """Return a SQL expression that partitions by week, for rows that arrive roughly in ``time_col`` order.

    Null and invalid dates share one partition.
    """
    return f"nvl(unix_date(try_cast({time_col} AS date)) div 7, -1)"


def bucket_by_hash(table: Table, keys: Sequence[str], expected: DataFrame) -> Table:
    """Return ``table`` hash-partitioned by ``keys``.

    A new table's bucket count is derived from the size of ``expected``. An existing table keeps its partitioning.
    """
    if folders.exists(table.spark, f"{table.path}/{DEFINITION_FILE}"):
        return replace(table, partition=Table.open(table.spark, table.path).partition)
    num_buckets = min(
        max(get_input_bytes(expected) // TARGET_BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS
    )
    return replace(table, partition=f"pmod(xxhash64({', '.join(keys)}), {num_buckets})")


def rebalance_by_partition(df: DataFrame, table: Table) -> DataFrame:
    """Rebalance ``df`` by table partition to reduce the number of output files. Spark splits large partitions."""
    return (
        df.withColumn("_part", F.expr(table.partition))
        .hint("rebalance", "_part")
        .drop("_part")
    )
