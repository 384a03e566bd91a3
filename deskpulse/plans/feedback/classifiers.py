"""Four-class sentiment classification using a lexicon or a trained model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.lexicon import NEGATIVE_TERMS, POSITIVE_TERMS, term_count
from deskpulse.functions.text import strict_utf8
from deskpulse.models.text_classifier import TextClassifier

LABELS = ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")
POSITIVE, NEGATIVE, NEUTRAL, MIXED = LABELS
CONFIDENCES = tuple(label.lower() for label in LABELS)
# Exclude "ai": it is a substring of nearly every long text, so it carries no sentiment signal.
POSITIVE_FEEDBACK_TERMS = tuple(term for term in POSITIVE_TERMS if term != "ai")

# Takes rows with a non-null ``text`` and adds ``sentiment`` and the four `CONFIDENCES` columns.
Classifier = Callable[[DataFrame], DataFrame]


def word_rule(rows: DataFrame) -> DataFrame:
    """Classify sentiment by lexicon, without training. Confidences are normalised term counts, not probabilities."""
    text = F.col("text")
    n_pos = F.col("_good")
    n_neg = F.col("_bad")
    sentiment = (
        F.when(n_pos * n_neg > 0, MIXED)
        .when(n_pos > 0, POSITIVE)
        .when(n_neg > 0, NEGATIVE)
        .otherwise(NEUTRAL)
    )
    weights = {
        "positive": n_pos,
        "negative": n_neg,
        "neutral": F.lit(0.5),
        "mixed": 2 * n_pos * n_neg,
    }
    total = sum(weights.values())
    return rows.withColumns(
        {
            "_good": term_count(text, POSITIVE_FEEDBACK_TERMS),
            "_bad": term_count(text, NEGATIVE_TERMS),
        }
    ).select(
        *rows.columns,
        sentiment.alias("sentiment"),
        *((weight / total).alias(name) for name, weight in weights.items()),
    )


def trained_classifier(model: TextClassifier) -> Classifier:
    """Wrap a model trained on `LABELS` as a `Classifier`."""

    def classify(rows: DataFrame) -> DataFrame:
        confidences = (
            F.col("confidences")[index].alias(label.lower())
            for index, label in enumerate(model.labels)
        )
        return model.predict(rows, "text").select(
            *rows.columns, F.col("predicted").alias("sentiment"), *confidences
        )

    return classify


def choose_classifier(
    spark: SparkSession, model: str | Classifier | None
) -> Classifier:
    """Resolve ``model`` to a classifier: load it if it is a path, use `word_rule` if None, or return it unchanged."""
    if isinstance(model, str):
        return trained_classifier(TextClassifier.load(spark, model))
    return model or word_rule


def classify_feedback_files(
    files: DataFrame, classifier: Classifier = word_rule
) -> DataFrame:
    """Replace ``content`` with ``sentiment`` and confidence columns, all null for files that are not valid UTF-8."""
    decoded_df = files.withColumn("text", strict_utf8(F.col("content"))).drop("content")
    decoded_df = decoded_df.withColumns(
        {"_readable": F.isnotnull("text"), "text": F.coalesce("text", F.lit(""))}
    )
    result_cols = {
        name: F.when(F.col("_readable"), F.col(name))
        for name in ("sentiment", *CONFIDENCES)
    }
    return classifier(decoded_df).withColumns(result_cols).drop("text", "_readable")
