"""Measures feature drift to show when the forest needs retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.numbers import is_finite
from deskpulse.operators.distributions import compute_ks_distances
from deskpulse.plans.anomaly.detection import new_readings
from deskpulse.plans.telemetry.history import READING_VALUES, get_valid_vitals
from deskpulse.sources.tables import read_table


def vitals_feature_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure the daily drift in heart rate and pace between new readings and the forest's training data.

    ``distance`` is the Kolmogorov-Smirnov statistic: 0 if the two distributions are identical, 1 if they do not
    overlap. Corrections and redeliveries are excluded because they are not scored; sensor faults are included.
    """
    history_df = read_table(spark, source, "vitals_history")
    new_df = new_readings(
        history_df, get_valid_vitals(read_table(spark, source, "telemetry_messages"))
    )
    daily_df = new_df.withColumn("sent_date", F.to_date("sent_at")).unpivot(
        "sent_date", READING_VALUES, "feature", "value"
    )
    training_df = history_df.filter(is_finite(*READING_VALUES)).unpivot(
        [], READING_VALUES, "feature", "value"
    )
    distances_df = compute_ks_distances(daily_df, training_df, "sent_date", "feature")
    return distances_df.withColumnsRenamed(
        {"sample_rows": "readings", "baseline_rows": "training_rows"}
    )
