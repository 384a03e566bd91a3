"""Telemetry queue reports: active athletes, heavy senders, redeliveries and out-of-order messages."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    DAYS_PER_WEEK,
    micros_between,
)
from deskpulse.operators.keyed import earliest_per_key
from deskpulse.operators.ordered import quantile_slices, with_running_aggregate
from deskpulse.operators.rows import evaluate_once, spread, with_json
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import create_scratch_folder

# Theta sketches with 2**14 entries are exact below that cardinality and have a standard error of 0.8% above it.
SKETCH_SIZE_LOG2 = 14
SKETCH_LANES = 32


def compute_lateness(messages: DataFrame) -> DataFrame:
    """Compute redelivery counts and lag behind the running maximum ``sent_at``, per queue and day."""
    group_keys = ["queue_name", "sent_date"]
    deliveries = messages.withColumn("sent_date", F.to_date("sent_at"))
    timeline = deliveries.select(
        *group_keys, "seq", "sent_at", F.col("sent_at").alias("newest")
    )
    lag = micros_between(F.col("sent_at"), F.col("newest"))
    lag_stats = (
        with_running_aggregate(
            timeline,
            ["queue_name"],
            quantile_slices(messages, "seq"),
            ["seq"],
            "newest",
            F.max,
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_if(lag > 60 * MICROS_PER_SECOND).alias("over_minute"),
            F.count_if(lag > SECONDS_PER_HOUR * MICROS_PER_SECOND).alias("over_hour"),
            F.max(lag).alias("max_lag_micros"),
        )
    )
    first_deliveries = earliest_per_key(
        deliveries.select("message_id", "seq", *group_keys), ["message_id"], ["seq"]
    )
    redeliveries = (F.col("deliveries") - F.coalesce("count", F.lit(0))).alias(
        "redeliveries"
    )
    return lag_stats.join(
        first_deliveries.groupBy(*group_keys).count(), group_keys, "left"
    ).select(
        *group_keys,
        "deliveries",
        redeliveries,
        "over_minute",
        "over_hour",
        "max_lag_micros",
    )


def build_daily_athlete_sketches(
    messages: DataFrame, prior_summaries: DataFrame
) -> DataFrame:
    """Build a mergeable ``sketch`` of distinct athletes and a count of their ``deliveries`` for each send date.

    Each load is assumed to cover a contiguous log range from ``first_seq`` to ``last_seq``. Deliveries in a range
    already covered by ``prior_summaries`` are not counted again.
    """
    df, body = with_json(spread(messages), "body")
    ranges = prior_summaries.groupBy("sent_date").agg(
        F.collect_list(F.struct("first_seq", "last_seq")).alias("stretches")
    )
    is_counted = F.exists(
        "stretches",
        lambda seq_range: F.col("seq").between(seq_range.first_seq, seq_range.last_seq),
    )
    return (
        evaluate_once(df, athlete=body["athlete"].key(), sent_date=F.to_date("sent_at"))
        .filter(F.isnotnull("athlete"))
        .join(ranges, "sent_date", "left")
        .groupBy("sent_date")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count_if(~is_counted.eqNullSafe(True)).alias("deliveries"),
            F.theta_sketch_agg("athlete", SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )


def estimate_active_athletes(summaries: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct athletes using only the output of `build_daily_athlete_sketches`."""
    daily_sketches = summaries.groupBy("sent_date").agg(
        F.sum("deliveries").alias("deliveries"),
        F.theta_union_agg("sketch", SKETCH_SIZE_LOG2).alias("sketch"),
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1)))
    weekly_sketches = (
        daily_sketches.withColumn("days_later", day_offsets)
        .groupBy(F.date_add("sent_date", F.col("days_later")).alias("sent_date"))
        .agg(F.theta_union_agg("sketch", SKETCH_SIZE_LOG2).alias("week_sketch"))
    )
    return daily_sketches.join(weekly_sketches, "sent_date").select(
        "sent_date",
        "deliveries",
        F.theta_sketch_estimate("sketch").alias("day_athletes"),
        F.theta_sketch_estimate("week_sketch").alias("week_athletes"),
    )


def find_heavy_senders(messages: DataFrame, min_share: float) -> DataFrame:
    """Return all senders with at least ``min_share`` of their queue's deliveries, and none below 90% of that threshold.

    Frequent-items sketches avoid shuffling all senders. A sketch of size n has an error of at most 3.5 / n of its row
    count. Senders are hashed into buckets with one sketch each, so no single task merges all sketches for a queue.
    """
    sketch_size = F.lit(math.ceil(100 / min_share))
    top_senders = F.call_function(
        "approx_top_k", F.col("sender_id"), sketch_size, sketch_size
    )

    def is_heavy_hitter(count: Column) -> Column:
        return count >= F.col("queue_deliveries") * (0.95 * min_share)

    return (
        messages.filter(F.isnotnull("sender_id"))
        .groupBy("queue_name", F.pmod(F.xxhash64("sender_id"), F.lit(SKETCH_LANES)))
        .agg(top_senders.alias("top"), F.count("*").alias("queue_deliveries"))
        .withColumn(
            "top", F.filter("top", lambda sender: is_heavy_hitter(sender["count"]))
        )
        .withColumn(
            "queue_deliveries",
            F.sum("queue_deliveries").over(Window.partitionBy("queue_name")),
        )
        .select(
            "queue_name",
            F.inline("top").alias("sender_id", "deliveries"),
            "queue_deliveries",
        )
        .filter(is_heavy_hitter(F.col("deliveries")))
    )


def telemetry_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Report redelivery counts and out-of-order lag per queue and day.

    Lag is the time between a delivery's ``sent_at`` and the latest ``sent_at`` seen so far in its queue.
    """
    return compute_lateness(read_table(spark, source, "telemetry_messages"))


def approx_active_athletes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate daily and weekly active athletes.

    Each load appends one summary per send date to ``athlete_sketches``, so late-arriving deliveries count toward the
    day they were sent. A load may replay or extend earlier loads.
    """
    schema = "sent_date date, first_seq bigint, last_seq bigint, deliveries bigint, sketch binary"
    path = f"{output or create_scratch_folder(spark)}/athlete_sketches"
    sketches = Table(spark, path, schema, keys=["sent_date", "first_seq", "last_seq"])
    sketches.insert_new(
        build_daily_athlete_sketches(
            read_table(spark, source, "telemetry_messages"), sketches.read()
        )
    )
    return estimate_active_athletes(sketches.read())


def approx_heavy_senders(
    spark: SparkSession, source: str, *, share: float = 0.01
) -> DataFrame:
    """Find the devices that send at least ``share`` of a queue's deliveries.

    Returns one row per queue and device, with the device's estimated delivery count and the queue's exact total.
    """
    return find_heavy_senders(read_table(spark, source, "telemetry_messages"), share)
