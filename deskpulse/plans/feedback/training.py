"""Train the sentiment model on manually labelled feedback."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.text import strict_utf8
from deskpulse.functions.times import at
from deskpulse.models.text_classifier import (
    ACCURACY_SCHEMA,
    TRAIN,
    TextClassifier,
    held_out_accuracy,
    split_by_time,
)
from deskpulse.operators.rows import spread
from deskpulse.plans.feedback.classifiers import LABELS, trained_classifier
from deskpulse.sinks.tables import Table
from deskpulse.sources.tables import read_table
from deskpulse.workspace import create_scratch_folder, run_concurrently

_SCHEMA = """
    object_id bigint, label string, split string, sentiment string,
    positive double, negative double, neutral double, mixed double
"""


def feedback_sentiment_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    test_from: datetime = datetime(2024, 1, 24),
) -> DataFrame:
    """Train a sentiment model on labelled files created before ``test_from`` and classify all readable feedback.

    Writes ``sentiment_model`` (which the feedback jobs accept as ``model``), ``sentiment_predictions`` and
    ``sentiment_accuracy``. Returns the predictions.
    """
    output = output or create_scratch_folder(spark)
    split = split_by_time(
        F.col("label").isin(*LABELS), F.col("created_at") < at(test_from)
    )
    examples = (
        spread(read_table(spark, source, "feedback_objects"), costly=True)
        .select(
            "object_id",
            "label",
            split.alias("split"),
            strict_utf8(F.col("content")).alias("text"),
        )
        .filter(F.isnotnull("text"))
    )
    model = TextClassifier.fit(
        examples.filter(F.col("split") == TRAIN), "text", "label", LABELS
    )
    predictions = Table(spark, f"{output}/sentiment_predictions", _SCHEMA)
    run_concurrently(
        spark,
        lambda: model.save(spark, f"{output}/sentiment_model"),
        lambda: predictions.replace(trained_classifier(model)(examples)),
    )
    accuracy = held_out_accuracy(predictions.read(), "label", "sentiment")
    Table(spark, f"{output}/sentiment_accuracy", ACCURACY_SCHEMA).replace(accuracy)
    return predictions.read().drop("label")
