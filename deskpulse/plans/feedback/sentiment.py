"""Classify feedback files referenced by object events and store one JSON result per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.text import fill_template, strict_utf8
from deskpulse.operators.joins import lookup_join, semi_join
from deskpulse.operators.keyed import latest_per_key
from deskpulse.operators.rows import accepted, null_if_rejected, refused
from deskpulse.plans.feedback.classifiers import (
    CONFIDENCES,
    Classifier,
    choose_classifier,
    classify_feedback_files,
)
from deskpulse.plans.uploads.events import parse_first_event_records
from deskpulse.sinks.routing import update_failures
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import materialize, create_scratch_folder, run_concurrently

CONSUMER = "feedback"
OBJECT_KEYS = ["bucket_name", "object_key"]
UPLOAD_ORDER = ["created_at", "object_id"]
RESULT_NAME = "result-{key}.json"
RESULT_SCHEMA = """
    result_key string, original_file string, sentiment string,
    scores struct<Positive: double, Negative: double, Neutral: double, Mixed: double>
"""


def result_key(original_file: Column) -> Column:
    """Build the key under which a file's result is stored."""
    return fill_template(RESULT_NAME, key=original_file)


def with_nested_scores(results: DataFrame) -> DataFrame:
    """Add the confidences as the ``scores`` struct used in JSON results."""
    return results.withColumn(
        "scores", F.struct(*(F.col(name).alias(name.title()) for name in CONFIDENCES))
    )


def flatten_scores(names: Sequence[str] = CONFIDENCES) -> list[Column]:
    """Return fields of the ``scores`` struct as top-level columns."""
    return [F.col("scores")[name.title()].alias(name) for name in names]


def build_file_results(classified_df: DataFrame) -> DataFrame:
    """Drop unreadable files and add the JSON result fields."""
    key = F.col("object_key")
    keyed_df = classified_df.withColumns(
        {"original_file": key, "result_key": result_key(key)}
    )
    return with_nested_scores(keyed_df.filter(F.isnotnull("sentiment")))


def result_table(spark: SparkSession, output: str) -> Table:
    """Return the JSON results table, which keeps the latest event's record per ``result_key``.

    Backfilled results have a null ``envelope_id``.
    """
    schema = f"{RESULT_SCHEMA}, envelope_id bigint, object_id bigint"
    return Table(
        spark,
        f"{output}/feedback_results",
        schema,
        ["result_key"],
        ["envelope_id"],
        format="json",
    )


def failed_events_table(spark: SparkSession, output: str) -> Table:
    """Return the table of events that have not yet produced a result, each with its latest error."""
    schema = "envelope_id bigint, bucket_name string, original_file string, error string, payload string"
    return Table(spark, f"{output}/failed_feedback", schema, keys=["envelope_id"])


def parse_feedback_events(events: DataFrame) -> DataFrame:
    """Return one row per feedback event, using the raw, undecoded key as ``object_key``."""
    return parse_first_event_records(events, CONSUMER).withColumnRenamed(
        "raw_key", "object_key"
    )


def analyse_events(
    events: DataFrame, objects: DataFrame, classifier: Classifier
) -> DataFrame:
    """Add the file's sentiment or an ``error`` to each event from `parse_feedback_events`.

    Only files referenced by an event are classified, each once regardless of how many events reference it.
    """
    classified_df = classify_feedback_files(
        semi_join(objects.drop("label"), events, OBJECT_KEYS), classifier
    )
    latest_df = latest_per_key(classified_df, OBJECT_KEYS, UPLOAD_ORDER)
    error = (
        F.when(F.isnull("object_key"), "bad_event")
        .when(F.isnull("object_id"), "not_found")
        .when(F.isnull("sentiment"), "unreadable")
    )
    return (
        lookup_join(events, latest_df, OBJECT_KEYS, spread_by="envelope_id")
        .withColumn("error", error)
        .select(
            "envelope_id",
            "bucket_name",
            "payload",
            "object_id",
            F.col("object_key").alias("original_file"),
            "error",
            *null_if_rejected(result_key=result_key(F.col("object_key"))),
            *("sentiment", "positive", "negative", "mixed", "neutral"),
        )
    )


def store_results(analysed_df: DataFrame, output: str, label: str = "") -> DataFrame:
    """Write the outcomes of `analyse_events` to `result_table` and `failed_events_table`, and return them."""
    spark = analysed_df.sparkSession
    outcomes = materialize(analysed_df)
    run_concurrently(
        spark,
        lambda: result_table(spark, output).upsert(
            with_nested_scores(accepted(outcomes)), label
        ),
        lambda: update_failures(failed_events_table(spark, output), outcomes, label),
    )
    return outcomes


def feedback_sentiment(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | Classifier | None = None,
) -> DataFrame:
    """Classify each feedback file referenced by an event, using ``model`` or, by default, `word_rule`.

    Updates ``feedback_results`` and ``failed_feedback``. Returns each event's outcome.
    """
    events = materialize(
        parse_feedback_events(read_table(spark, source, "object_events"))
    )
    analysed_df = analyse_events(
        events,
        read_table(spark, source, "feedback_objects"),
        choose_classifier(spark, model),
    )
    return store_results(analysed_df, output or create_scratch_folder(spark)).drop(
        "bucket_name", "payload", "object_id"
    )


def feedback_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    model: str | Classifier | None = None,
) -> DataFrame:
    """Backfill ``feedback_results`` for every key that has a readable file but no result.

    Existing results are unchanged. If the table does not exist, it is first populated from the events. When several
    files share a key, the latest readable one is used. Unreadable files without a result are recorded in
    ``unreadable_feedback``. Returns all stored results, each with its ``origin``.
    """
    output = output or create_scratch_folder(spark)
    results = result_table(spark, output)
    if not results.is_written():
        feedback_sentiment(spark, source, output, model=model)
    files = read_table(spark, source, "feedback_objects").drop("label")
    error = F.when(F.isnull("content"), "no_content").when(
        F.isnull(strict_utf8(F.col("content"))), "invalid_utf8"
    )
    validated_df = files.withColumns(
        {"result_key": result_key(F.col("object_key")), "error": error}
    )
    missing_df = materialize(results.missing(validated_df))
    latest_df = latest_per_key(
        accepted(missing_df), ["result_key"], UPLOAD_ORDER
    ).withColumn("envelope_id", F.lit(None))
    schema = "object_id bigint, bucket_name string, object_key string, error string"
    run_concurrently(
        spark,
        lambda: results.upsert(
            build_file_results(
                classify_feedback_files(latest_df, choose_classifier(spark, model))
            )
        ),
        lambda: Table(
            spark, f"{output}/unreadable_feedback", schema, ["object_id"]
        ).insert_new(refused(missing_df)),
    )
    origin = (
        F.when(F.isnull("envelope_id"), "backfill").otherwise("event").alias("origin")
    )
    return results.read().select(
        "result_key",
        "original_file",
        "object_id",
        origin,
        "sentiment",
        *flatten_scores(),
    )
