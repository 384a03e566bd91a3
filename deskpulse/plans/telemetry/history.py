"""Vitals and training history tables. Upserts are last-write-wins per key and replace the entire row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.times import parse_instant
from deskpulse.operators.envelopes import RECORD_KEYS
from deskpulse.operators.keyed import keyed_upsert, latest_per_key
from deskpulse.operators.rows import accepted, evaluate_once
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
from deskpulse.sources.tables import SCHEMAS, read_table
from deskpulse.workspace import create_scratch_folder

READING_KEYS = ["athlete_id", "reading_ts"]
READING_VALUES = ["hr", "pace"]
READING_WEEK_PARTITION = week_partition_expr("left(reading_ts, 10)")
TRAINING_KEYS = ["athlete_id", "training_ts"]

# Individual deliveries and batches are independently ordered sources, so they are written to separate tables.
_DELIVERY_ORDER = ["seq"]
_BATCH_ORDER = RECORD_KEYS
_TRAINING_SCHEMA = (
    "athlete_id string, training_ts string, activity string, status string"
)


def vitals_table(spark: SparkSession, source: str, output: str) -> Table:
    """Return the vitals table for individual deliveries, seeded from the stored readings in ``source``."""
    schema = f"{SCHEMAS['vitals_history']}, seq bigint"
    stored = read_table(spark, source, "vitals_history")
    return Table(
        spark,
        f"{output}/vitals",
        schema,
        READING_KEYS,
        _DELIVERY_ORDER,
        stored,
        READING_WEEK_PARTITION,
    )


def batched_vitals_table(spark: SparkSession, source: str, output: str) -> Table:
    """Return the vitals table for queue batches, seeded from the stored readings in ``source``."""
    schema = f"{SCHEMAS['vitals_history']}, envelope_id bigint, pos int"
    stored = read_table(spark, source, "vitals_history")
    return Table(
        spark,
        f"{output}/vitals_from_batches",
        schema,
        READING_KEYS,
        _BATCH_ORDER,
        stored,
        READING_WEEK_PARTITION,
    )


def training_table(spark: SparkSession, output: str) -> Table:
    """Return the training table for individual deliveries."""
    return Table(
        spark,
        f"{output}/training",
        f"{_TRAINING_SCHEMA}, seq bigint",
        TRAINING_KEYS,
        _DELIVERY_ORDER,
    )


def batched_training_table(spark: SparkSession, output: str) -> Table:
    """Return the training table for queue batches."""
    schema = f"{_TRAINING_SCHEMA}, envelope_id bigint, pos int"
    return Table(
        spark, f"{output}/training_from_batches", schema, TRAINING_KEYS, _BATCH_ORDER
    )


def get_valid_vitals(messages: DataFrame) -> DataFrame:
    """Return valid vitals deliveries, including redeliveries."""
    return accepted(validate_deliveries(messages, VITALS)).select(
        "seq", "sent_at", *READING_KEYS, *READING_VALUES
    )


def merge_vitals(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert valid deliveries into ``stored`` without writing the result. ``seq`` is null for rows with no update."""
    return keyed_upsert(
        stored,
        get_valid_vitals(messages).drop("sent_at"),
        READING_KEYS,
        _DELIVERY_ORDER,
    )


def merge_training(messages: DataFrame) -> DataFrame:
    """Return the latest valid training entry for each key without writing the result."""
    updates = accepted(validate_deliveries(messages, TRAINING)).select(
        *TRAINING_KEYS, "activity", "status", "seq"
    )
    return latest_per_key(updates, TRAINING_KEYS, _DELIVERY_ORDER)


def with_reading_time(readings: DataFrame) -> DataFrame:
    """Add ``reading_time`` by parsing ``reading_ts`` to a UTC timestamp, or null if parsing fails."""
    return evaluate_once(readings, reading_time=parse_instant(F.col("reading_ts")))


def with_training_time(entries: DataFrame) -> DataFrame:
    """Add ``training_time`` by parsing ``training_ts`` to a UTC timestamp, or null if parsing fails."""
    return evaluate_once(entries, training_time=parse_instant(F.col("training_ts")))


def vitals_history_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert valid heart-rate and pace deliveries into the ``vitals`` table.

    The table is seeded from the stored readings, and the highest ``seq`` per key wins. Invalid deliveries are
    quarantined in ``refused_deliveries``. Returns the updated table.
    """
    output = output or create_scratch_folder(spark)
    history = vitals_table(spark, source, output)
    validated = validate_deliveries(
        read_table(spark, source, "telemetry_messages"), VITALS
    )
    write_validated(
        validated, history.upsert, quarantine_table(spark, output).insert_new
    )
    readings = with_reading_time(history.read())
    return readings.select(
        *READING_KEYS, "reading_time", *READING_VALUES, F.col("seq").alias("last_seq")
    )


def training_history_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert batched training logs into ``training_from_batches``, filling missing fields with defaults.

    The latest record per key wins, ordered by batch and then position. Invalid records and unreadable batches are
    quarantined in ``refused_records``. Returns the updated table.
    """
    output = output or create_scratch_folder(spark)
    history = batched_training_table(spark, output)
    validated = validate_batches(read_table(spark, source, "record_batches"), TRAINING)
    write_validated(
        validated, history.upsert, refused_records(spark, output).insert_new
    )
    return history.read().drop("pos")
