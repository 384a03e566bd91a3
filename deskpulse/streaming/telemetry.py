"""Streaming jobs for the athlete telemetry queues."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.times import at, start_of_hour
from deskpulse.operators.ordered import build_change_feed
from deskpulse.plans.telemetry.history import (
    READING_KEYS,
    READING_VALUES,
    TRAINING_KEYS,
    batched_vitals_table,
    training_table,
    vitals_table,
    get_valid_vitals,
    with_training_time,
)
from deskpulse.plans.telemetry.intake import (
    TRAINING,
    VITALS,
    validate_batches,
    validate_deliveries,
    quarantine_table,
    refused_records,
)
from deskpulse.sinks.partitions import week_partition_expr
from deskpulse.sinks.routing import write_validated
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import SCHEMAS
from deskpulse.streaming.runner import (
    BatchHandler,
    Trigger,
    run_deduplicated_stream,
    run_stream,
)
from deskpulse.streaming.totals import add_to_totals
from deskpulse.workspace import materialize, create_scratch_folder

_HOURLY_SCHEMA = """
    athlete_id string, hour_start timestamp_ntz, messages bigint, hr_sum double, max_hr double, pace_sum double
"""


def stream_training_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Upsert live queue messages into ``training``, keeping the row with the highest ``seq`` per key across batches."""
    output = output or create_scratch_folder(spark)
    history = training_table(spark, output)
    handler = _make_batch_handler(
        lambda batch_df: validate_deliveries(batch_df, TRAINING),
        history,
        quarantine_table(spark, output),
    )
    messages_df = trigger.follow(spark, source, "telemetry_messages").filter(
        F.col("queue_name") == TRAINING
    )
    run_stream(
        messages_df, "training_history", output, handler, trigger, compact=[history]
    )
    training_df = with_training_time(history.read())
    return training_df.select(
        *TRAINING_KEYS,
        "training_time",
        "activity",
        "status",
        F.col("seq").alias("last_seq"),
    )


def stream_vitals_history(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Upsert readings from queue batches into ``vitals_from_batches``. Batches may arrive out of order."""
    output = output or create_scratch_folder(spark)
    history = batched_vitals_table(spark, source, output)
    handler = _make_batch_handler(
        lambda batch_df: validate_batches(batch_df, VITALS),
        history,
        refused_records(spark, output),
    )
    record_batches_df = trigger.follow(spark, source, "record_batches").filter(
        F.col("feed") == VITALS
    )
    run_stream(
        record_batches_df, "vitals_history", output, handler, trigger, compact=[history]
    )
    return history.read().drop("pos")


def stream_vitals_change_feed(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    joins_at: datetime = datetime(2024, 1, 2),
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Append insert and update events to ``vitals_changes`` for a consumer that subscribes at ``joins_at``.

    The consumer's starting offset is the last delivery on any queue sent before that time, so late data can advance it.
    Earlier writes update the state without emitting events, so existing keys are not reported as inserts. Files must
    arrive in ``seq`` order. Returns the events after the offset.
    """
    output = output or create_scratch_folder(spark)
    change_feed = Table(
        spark,
        f"{output}/vitals_changes",
        f"seq bigint, event_name string, {SCHEMAS['vitals_history']}",
    )
    state_table = vitals_table(spark, source, f"{output}/change_feed_state")
    offset_table = Table(spark, f"{output}/change_feed_state/position", "seq bigint")

    def filter_after_offset(events_df: DataFrame) -> DataFrame:
        ((start_offset,),) = offset_table.read().agg(F.max("seq")).collect()
        return (
            events_df
            if start_offset is None
            else events_df.filter(F.col("seq") > start_offset)
        )

    def capture_changes(batch_df: DataFrame, label: str) -> None:
        offsets_df = (
            batch_df.filter(F.col("sent_at") < at(joins_at))
            .select("seq")
            .unionByName(offset_table.read())
        )
        offset_table.replace(offsets_df.agg(F.max("seq").alias("seq")), label)
        updates_df = materialize(get_valid_vitals(batch_df))
        events_df = build_change_feed(
            state_table.read(around=updates_df),
            updates_df,
            READING_KEYS,
            READING_VALUES,
            "seq",
        )
        change_feed.append(filter_after_offset(events_df), label)
        # Upsert last, so a batch replayed before its events are written is compared against the same state.
        state_table.upsert(updates_df, label)

    messages_df = trigger.follow(spark, source, "telemetry_messages")
    run_stream(
        messages_df,
        "vitals_change_feed",
        output,
        capture_changes,
        trigger,
        compact=[state_table],
    )
    return filter_after_offset(change_feed.read())


def stream_message_dedup(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Append the first delivery of each message to ``message_log``. Files must arrive in ``seq`` order."""
    output = output or create_scratch_folder(spark)
    message_log = Table(
        spark,
        f"{output}/message_log",
        SCHEMAS["telemetry_messages"],
        keys=["message_id"],
    )
    messages_df = trigger.follow(spark, source, "telemetry_messages")
    run_deduplicated_stream(
        messages_df,
        "message_dedup",
        output,
        message_log.append,
        trigger,
        key="message_id",
        seq="seq",
    )
    return message_log.read().select(
        "message_id", "seq", "queue_name", "sender_id", "sent_at", "body"
    )


def stream_vitals_hourly(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trigger: Trigger = Trigger(),
) -> DataFrame:
    """Aggregate heart rate and pace per athlete and hour into ``hourly_vitals``; late messages update their hour.

    Only the first delivery of each message is counted, so files must arrive in ``seq`` order.
    """
    output = output or create_scratch_folder(spark)
    keys = ["athlete_id", "hour_start"]
    hourly_totals = Table(
        spark,
        f"{output}/hourly_vitals",
        _HOURLY_SCHEMA,
        keys,
        partition=week_partition_expr("hour_start"),
    )
    measures = {
        "messages": (F.count("*"), F.sum),
        "hr_sum": (F.sum("hr"), F.sum),
        "max_hr": (F.max("hr"), F.max),
        "pace_sum": (F.sum("pace"), F.sum),
    }

    def update_totals(deduplicated_df: DataFrame, label: str) -> None:
        readings_df = get_valid_vitals(deduplicated_df).withColumn(
            "hour_start", start_of_hour(F.col("sent_at"))
        )
        add_to_totals(hourly_totals, readings_df, measures, label)

    messages_df = trigger.follow(spark, source, "telemetry_messages").drop("sender_id")
    run_deduplicated_stream(
        messages_df,
        "vitals_hourly",
        output,
        update_totals,
        trigger,
        key="message_id",
        seq="seq",
        compact=[hourly_totals],
    )
    mean_hr, mean_pace = (
        (F.col(f"{name}_sum") / F.col("messages")).alias(f"mean_{name}")
        for name in READING_VALUES
    )
    return hourly_totals.read().select(*keys, "messages", mean_hr, "max_hr", mean_pace)


def _make_batch_handler(
    validate: Callable[[DataFrame], DataFrame], history: Table, quarantine: Table
) -> BatchHandler:
    def process_batch(batch_df: DataFrame, label: str) -> None:
        write_validated(
            validate(batch_df),
            partial(history.upsert, label=label),
            partial(quarantine.upsert, label=label),
        )

    return process_batch
