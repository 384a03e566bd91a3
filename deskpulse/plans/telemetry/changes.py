"""Change data capture (CDC) for the vitals table: derive the change feed, parse it and apply it to a replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.logic import any_of
from deskpulse.functions.numbers import parse_decimal
from deskpulse.operators.envelopes import RECORD_KEYS, unnest_records
from deskpulse.operators.joins import bloom_prefilter
from deskpulse.operators.ordered import build_change_feed
from deskpulse.operators.rows import evaluate_once, null_if_rejected
from deskpulse.plans.telemetry.history import (
    READING_KEYS,
    READING_VALUES,
    get_valid_vitals,
)
from deskpulse.sinks.routing import write_validated
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import SCHEMAS, read_table
from deskpulse.workspace import materialize, create_scratch_folder

CHANGES = "changes"
INSERT = "INSERT"
MODIFY = "MODIFY"
REMOVE = "REMOVE"
SKIPPED_SCHEMA = "envelope_id bigint, pos int, event_name string, athlete_id string, reading_ts string, error string"


def parse_change_records(
    batches: DataFrame, keep_unreadable: bool = False
) -> DataFrame:
    """Return one row per change record, decoding DynamoDB's ``S`` (string) and ``N`` (numeric string) attributes."""
    df, record = unnest_records(
        batches.filter(F.col("feed") == CHANGES), keep_unreadable
    )
    keys = record["dynamodb"]["Keys"]
    new_image = record["dynamodb"]["NewImage"]
    fields = {
        "event_name": record["eventName"].string(),
        "athlete_id": keys["AthleteID"]["S"].string(),
        "reading_ts": keys["Timestamp"]["S"].string(),
        "has_image": new_image.members().isNotNull(),
        "hr_text": new_image["HR"]["N"].string(),
        "pace_text": new_image["Pace"]["N"].string(),
    }
    flattened = evaluate_once(df, **fields).select(
        *RECORD_KEYS, "envelope_error", *fields
    )
    return evaluate_once(
        flattened,
        hr=parse_decimal(F.col("hr_text")),
        pace=parse_decimal(F.col("pace_text")),
    )


def extract_change_features(records: DataFrame) -> DataFrame:
    """Return both features and a CSV ``feature_line``, or an ``error``, for each row from `parse_change_records`."""
    error = F.when(~F.col("has_image"), "no_image").when(
        F.isnull("hr") | F.isnull("pace"), "bad_feature"
    )
    features = null_if_rejected(
        hr=F.col("hr"),
        pace=F.col("pace"),
        feature_line=F.concat_ws(",", "hr_text", "pace_text"),
    )
    return records.withColumn("error", error).select(
        *RECORD_KEYS, "event_name", *READING_KEYS, *features, "error"
    )


def change_record_scan(spark: SparkSession, source: str) -> DataFrame:
    """Parse logged change records into typed columns and a CSV feature line for the anomaly model.

    Returns one row per record of any event type. ``error`` is ``no_image`` or ``bad_feature`` if the features cannot
    be extracted.
    """
    return extract_change_features(
        parse_change_records(read_table(spark, source, "record_batches"))
    )


def vitals_change_feed(spark: SparkSession, source: str) -> DataFrame:
    """Derive the inserts and updates produced by applying deliveries to the stored readings.

    Returns one row with the new values for each write that changes a value. Replaying the feed reproduces the merged
    history. A Bloom filter drops most stored readings with no matching write before the shuffle.
    """
    messages = read_table(spark, source, "telemetry_messages")
    stored = read_table(spark, source, "vitals_history")
    updates = materialize(
        get_valid_vitals(messages).select("seq", *READING_KEYS, *READING_VALUES)
    )
    return build_change_feed(
        bloom_prefilter(stored, updates, READING_KEYS),
        updates,
        READING_KEYS,
        READING_VALUES,
        "seq",
    )


def change_feed_replica(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply the logged change feed to ``vitals_replica``, seeded from the stored readings, and return the replica.

    Deleted keys are retained as tombstones so that replaying an older change cannot restore them.
    """
    output = output or create_scratch_folder(spark)
    event_name = F.coalesce("event_name", F.lit(""))
    error = (
        F.when(
            any_of(F.coalesce(key, F.lit("")) == "" for key in READING_KEYS), "bad_key"
        )
        .when(~event_name.isin(INSERT, MODIFY, REMOVE), "unknown_event")
        .when((event_name != REMOVE) & ~F.col("has_image"), "no_image")
    )
    validated = parse_change_records(
        read_table(spark, source, "record_batches"), keep_unreadable=True
    ).withColumns(
        {"error": F.coalesce("envelope_error", error), "removed": event_name == REMOVE}
    )
    replica = Table(
        spark,
        f"{output}/vitals_replica",
        f"{SCHEMAS['vitals_history']}, envelope_id bigint, pos int, removed boolean",
        keys=READING_KEYS,
        version=RECORD_KEYS,
        initial=read_table(spark, source, "vitals_history"),
    )
    skipped_changes = Table(
        spark, f"{output}/skipped_changes", SKIPPED_SCHEMA, RECORD_KEYS
    )
    write_validated(validated, replica.upsert, skipped_changes.insert_new)
    return (
        replica.read().filter(~F.col("removed").eqNullSafe(True)).drop("pos", "removed")
    )
