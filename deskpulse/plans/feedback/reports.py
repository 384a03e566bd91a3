"""Reports on all stored feedback files, with or without an event notification."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.operators.joins import lookup_join
from deskpulse.operators.rows import create_literal_df
from deskpulse.plans.feedback.classifiers import LABELS, classify_feedback_files
from deskpulse.plans.feedback.sentiment import CONSUMER, OBJECT_KEYS
from deskpulse.plans.uploads.events import explode_event_records
from deskpulse.sources.tables import read_table


def feedback_daily_sentiment(spark: SparkSession, source: str) -> DataFrame:
    """Count feedback files by sentiment and compute net sentiment per bucket and day.

    All stored files are classified with `word_rule`. ``net_sentiment`` is (positive - negative) / readable files.
    """
    readable_count = F.col("files") - F.col("unreadable")
    return (
        classify_feedback_files(read_table(spark, source, "feedback_objects"))
        .groupBy("bucket_name", F.to_date("created_at").alias("created_date"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(F.isnull("sentiment")).alias("unreadable"),
            *(
                F.count_if(F.col("sentiment") == label).alias(label.lower())
                for label in LABELS
            ),
        )
        .withColumn(
            "net_sentiment",
            F.try_divide(F.col("positive") - F.col("negative"), readable_count),
        )
    )


def feedback_label_confusion(spark: SparkSession, source: str) -> DataFrame:
    """Build the confusion matrix of `word_rule` predictions against manual labels.

    Always returns 16 rows, one per (label, prediction) pair. On the diagonal, ``label_share`` is recall and
    ``sentiment_share`` is precision.
    """
    labelled_df = read_table(spark, source, "feedback_objects").filter(
        F.col("label").isin(*LABELS)
    )
    zero_counts = create_literal_df(
        spark,
        product(LABELS, LABELS, [0]),
        "label string, sentiment string, files bigint",
    )
    share_cols = {
        f"{name}_share": F.try_divide(
            "files", F.sum("files").over(Window.partitionBy(name))
        )
        for name in ("label", "sentiment")
    }
    return (
        classify_feedback_files(labelled_df)
        .select("label", "sentiment", F.lit(1).alias("files"))
        .unionByName(zero_counts)
        .groupBy("label", "sentiment")
        .agg(F.sum("files").alias("files"))
        .filter(F.isnotnull("sentiment"))
        .withColumns(share_cols)
    )


def object_event_reconcile(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile feedback files against object events to show which files need a backfill and why.

    ``state`` is ``reached``, ``missed_encoding`` (the key needed decoding), ``missed_position`` (the file was not in an
    event's first record) or ``no_event``.
    """
    records = explode_event_records(
        read_table(spark, source, "object_events").filter(F.col("consumer") == CONSUMER)
    )
    state = (
        F.when(
            F.bool_or(F.col("handled") & (F.col("object_key") == F.col("raw_key"))),
            "reached",
        )
        .when(F.bool_or("handled"), "missed_encoding")
        .otherwise("missed_position")
    )
    event_summary = (
        records.withColumn(
            "object_key", F.explode(F.array_distinct(F.array("raw_key", "decoded_key")))
        )
        .groupBy(*OBJECT_KEYS)
        .agg(F.count("*").alias("notifications"), state.alias("state"))
    )
    files = read_table(spark, source, "feedback_objects").select(
        "object_id", *OBJECT_KEYS
    )
    return (
        lookup_join(files, event_summary, OBJECT_KEYS, spread_by="object_id")
        .fillna({"notifications": 0, "state": "no_event"})
        .select("object_id", "object_key", "notifications", "state")
    )
