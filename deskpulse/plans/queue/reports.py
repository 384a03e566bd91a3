"""Operational reports on ticket queue backlog and delivery latency."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.numbers import floor_div, approx_percentiles
from deskpulse.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    at,
    micros_between,
    seconds,
)
from deskpulse.plans.queue.lifecycle import (
    DEFAULT_AS_OF,
    REFUSED,
    dead_letter_expiry,
    main_queue_expiry,
    compute_message_states,
)
from deskpulse.plans.queue.receives import DEAD, DELIVERED
from deskpulse.sources.tables import read_table


def compute_hourly_backlog(
    states: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Compute the hourly depth of the main and dead-letter queues from ``start`` to ``end``.

    Each message contributes +1 when it enters a queue and -1 when it leaves. These deltas are aggregated by hour
    first, so the running total processes only one row per hour.
    """
    num_hours = max((end - start) // timedelta(hours=1) + 1, 0)

    def ceil_to_hour_index(timestamp: Column) -> Column:
        hour = -floor_div(
            micros_between(timestamp, at(start)), SECONDS_PER_HOUR * MICROS_PER_SECOND
        )
        return F.least(F.greatest(hour, F.lit(0)), F.lit(num_hours))

    def build_depth_deltas(
        queue: str, entered_at: Column, exited_at: Column
    ) -> list[Column]:
        timestamps_by_delta = {1: entered_at, -1: F.greatest(entered_at, exited_at)}
        return [
            F.struct(
                ceil_to_hour_index(ts).alias("hour"),
                F.lit(queue).alias("queue"),
                F.lit(delta).alias("step"),
            )
            for delta, ts in timestamps_by_delta.items()
        ]

    def compute_depth(queue: str) -> Column:
        net_change = F.sum(F.when(F.col("queue") == queue, F.col("step")).otherwise(0))
        return F.sum(net_change).over(Window.orderBy("hour")).alias(f"{queue}_depth")

    main_deltas = build_depth_deltas(
        "main", F.col("sent_at"), F.least("decided_at", main_queue_expiry())
    )
    dlq_deltas = build_depth_deltas(
        "dead", F.greatest("sent_at", "decided_at"), dead_letter_expiry()
    )
    deltas = F.when(
        F.col("state") == DEAD, F.array(*main_deltas, *dlq_deltas)
    ).otherwise(F.array(*main_deltas))
    hour_spine = states.sparkSession.range(num_hours, numPartitions=1).toDF("hour")
    return (
        states.filter(F.col("state") != REFUSED)
        .select(F.inline(deltas))
        .filter(F.col("hour") < num_hours)
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("hour")
        .agg(compute_depth("main"), compute_depth("dead"))
        .select(
            (at(start) + seconds(SECONDS_PER_HOUR) * F.col("hour")).alias("at_hour"),
            "main_depth",
            "dead_depth",
        )
    )


def queue_backlog_hourly(
    spark: SparkSession,
    source: str,
    *,
    start: datetime = datetime(2024, 1, 1),
    end: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Reconstruct the hourly backlog of the main and dead-letter queues.

    Returns one row per hour from ``start`` to ``end``, with zeros for empty queues. Oversized messages are never
    enqueued, so they are excluded.
    """
    messages = read_table(spark, source, "ticket_messages")
    attempts = read_table(spark, source, "delivery_attempts")
    return compute_hourly_backlog(
        compute_message_states(messages, attempts), start, end
    )


def approx_delivery_latency(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 delivery latency, with a rank error of at most 0.1%.

    Counts and maxima are exact. Latencies are in microseconds and can be negative due to consumer clock skew.
    """
    messages = read_table(spark, source, "ticket_messages")
    attempts = read_table(spark, source, "delivery_attempts")
    latency = micros_between(F.col("sent_at"), F.col("decided_at"))
    return (
        compute_message_states(messages, attempts)
        .filter(F.col("state") == DELIVERED)
        .groupBy(F.to_date("sent_at").alias("sent_date"))
        .agg(
            F.count("*").alias("delivered"),
            F.max(latency).alias("max_micros"),
            *approx_percentiles(
                latency, [50, 95, 99], rank_error=0.001, name="p{}_micros"
            ),
        )
    )
