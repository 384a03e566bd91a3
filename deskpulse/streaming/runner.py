"""Run streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators.joins import lookup_join
from deskpulse.session import default_settings, is_local_mode
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import stream_table
from deskpulse.workspace import materialize, scratch_scope

# Takes a micro-batch and the commit label for its writes. A batch replayed after a restart gets the same label.
BatchHandler = Callable[[DataFrame, str], None]

# State is never evicted, so store it on disk with RocksDB rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Trigger:
    """Trigger and compaction settings for a streaming query.

    Each micro-batch reads at most ``files_per_batch`` files. If ``interval_seconds`` is set, the query runs
    indefinitely at that interval; otherwise it processes the available input and stops. Tables that the stream reads
    or upserts into are compacted once they reach ``max_commits`` commits.
    """

    files_per_batch: int | None = None
    interval_seconds: int | None = None
    max_commits: int = 20

    def follow(self, spark: SparkSession, source: str, table_name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(spark, source, table_name, self.files_per_batch)


def run_stream(
    stream_df: DataFrame,
    name: str,
    output: str,
    handler: BatchHandler,
    trigger: Trigger,
    compact: Sequence[Table] = (),
) -> None:
    """Run ``handler`` on each micro-batch, compact the ``compact`` tables as needed, and block until the query ends."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so labels from a new checkpoint never collide with earlier commits.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(batch_df, f"{query_id or name}-{batch_id}")
        for table in compact:
            if len(table.commits()) >= trigger.max_commits:
                table.compact()

    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode("update")
    if trigger.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger.interval_seconds} seconds")
    settings = dict(_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is meant for clusters.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        query = writer.start(checkpointLocation=f"{output}/checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_deduplicated_stream(
    stream_df: DataFrame,
    name: str,
    output: str,
    handler: BatchHandler,
    trigger: Trigger,
    *,
    key: str,
    seq: str | None = None,
    parse: Callable[[DataFrame], DataFrame] | None = None,
    compact: Sequence[Table] = (),
) -> None:
    """Like `run_stream`, but deduplicate by ``key``, emitting one row from the first batch that contains each key.

    Keeps the row with the lowest ``seq``; without ``seq``, rows that share a key must be identical. Streaming
    ``dropDuplicates`` cannot choose which row to keep, and shuffles all rows of a hot key to one task. Instead, the
    state store only counts rows per key, and counts greater than one are unioned with each batch's rows. ``parse`` must
    map each row to one with the same key, and is applied independently of the counting.
    """
    duplicate_counts_df = (
        stream_df.groupBy(key).agg(F.count("*").alias("_ever")).filter("_ever > 1")
    )
    parsed_df = parse(stream_df) if parse else stream_df
    records_df = parsed_df.withColumn("_order", F.col(seq) if seq else F.rand())

    def deduplicate_batch(batch_df: DataFrame, label: str) -> None:
        # Evaluating the batch updates the state store, so materialize it exactly once regardless of `handler`.
        # Read it back in the job's session, because the streaming session has adaptive query execution disabled.
        batch_df = materialize(batch_df, read_in=stream_df.sparkSession)
        counts_df = batch_df.filter(F.isnotnull("_ever")).select(key, "_ever")
        # Materialize the small set of counts so Spark knows its size and can broadcast it to avoid shuffling the rows.
        counts_df = materialize(counts_df)
        joined_df = lookup_join(
            batch_df.filter(F.isnull("_ever")).drop("_ever"),
            counts_df,
            [key],
            spread_by="_order",
        )
        first_duplicates_df = (
            joined_df.filter(F.isnotnull("_ever"))
            .groupBy(key, "_ever")
            .agg(
                F.count("*").alias("_now"),
                F.min_by(F.struct(*parsed_df.columns), "_order").alias("first"),
            )
            .filter("_now = _ever")
        )
        unique_df = joined_df.filter(F.isnull("_ever")).select(*parsed_df.columns)
        handler(unique_df.union(first_duplicates_df.select("first.*")), label)

    run_stream(
        records_df.unionByName(duplicate_counts_df, allowMissingColumns=True),
        name,
        output,
        deduplicate_batch,
        trigger,
        compact,
    )
