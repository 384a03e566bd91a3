"""Predicts priorities for tickets submitted without one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.times import at
from deskpulse.models.text_classifier import (
    ACCURACY_SCHEMA,
    TRAIN,
    TextClassifier,
    held_out_accuracy,
    split_by_time,
)
from deskpulse.operators.rows import accepted
from deskpulse.plans.gateway.requests import PORTAL, deduplicate_requests
from deskpulse.plans.tickets.intake import DEFAULT_PRIORITY, validate_tickets
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import materialize, create_scratch_folder, run_concurrently

# The default is listed first so that it is the fallback prediction when there is no training data.
PRIORITIES = (DEFAULT_PRIORITY, "Low", "High", "Critical")

_SCHEMA = "request_id bigint, split string, given_priority string, predicted_priority string, confidence double"


def build_priority_examples(requests: DataFrame, test_from: datetime) -> DataFrame:
    """Return tickets whose issue is a string, with the customer-selected priority (if any) and dataset split."""
    validated_df, body = validate_tickets(requests)
    priority = body["priority"].string()
    label = F.when((F.col("route") == PORTAL) & priority.isin(*PRIORITIES), priority)
    examples = accepted(validated_df).select(
        "request_id",
        "received_at",
        body["issue"].string().alias("issue"),
        label.alias("given_priority"),
    )
    split = split_by_time(
        F.isnotnull("given_priority"), F.col("received_at") < at(test_from)
    )
    return (
        deduplicate_requests(examples)
        .filter(F.isnotnull("issue"))
        .withColumn("split", split)
        .drop("received_at")
    )


def ticket_priority_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_from: datetime = datetime(2024, 1, 24),
) -> DataFrame:
    """Train a classifier on portal tickets received before ``test_from`` and predict each ticket's priority.

    Writes ``priority_model``, ``priority_suggestions`` and ``priority_accuracy``. Returns the suggestions.
    """
    output = output or create_scratch_folder(spark)
    examples = materialize(
        build_priority_examples(read_table(spark, source, "api_requests"), test_from)
    )
    model = TextClassifier.fit(
        examples.filter(F.col("split") == TRAIN), "issue", "given_priority", PRIORITIES
    )
    predictions = model.predict(examples, "issue").withColumns(
        {
            "predicted_priority": F.col("predicted"),
            "confidence": F.array_max("confidences"),
        }
    )
    suggestions = Table(spark, f"{output}/priority_suggestions", _SCHEMA)
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output}/priority_model"),
        lambda: suggestions.replace(predictions),
    )
    accuracy = held_out_accuracy(
        suggestions.read(), "given_priority", "predicted_priority"
    )
    Table(spark, f"{output}/priority_accuracy", ACCURACY_SCHEMA).replace(accuracy)
    return suggestions.read()
